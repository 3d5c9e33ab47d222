from gridfall.cli import main

raise SystemExit(main())
