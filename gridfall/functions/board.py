"""Bitboard operations for the 4x4 grid. The functions take and return Spark SQL expressions.

A board is encoded as a bigint. Bit `4 * row + column`, zero-indexed from the bottom left, marks a
first-mover disc; the same bit shifted left by 16 marks an opponent disc. A set of cells is a 16-bit
mask in the same layout. Arguments are repeated in the generated SQL, so pass column names.
"""

from gridfall.functions.moves import GRID_WIDTH

COLUMNS = tuple(range(1, GRID_WIDTH + 1))
CELL_COUNT = GRID_WIDTH * GRID_WIDTH
BOTTOM_ROW = 0x000F
LEFT_COLUMN = 0x1111

_ALL_CELLS = 0xFFFF
_DIAGONAL_MASKS = (0x8421, 0x1248)
_WINNING_LINE_MASKS = (
    *(BOTTOM_ROW << GRID_WIDTH * row for row in range(GRID_WIDTH)),
    *(LEFT_COLUMN << column for column in range(GRID_WIDTH)),
    *_DIAGONAL_MASKS,
)


def side_cells(board: str, side: str | int) -> str:
    """Return the mask of cells occupied by side 0 (first mover) or side 1 (opponent)."""
    return f"(shiftright({board}, {CELL_COUNT} * ({side})) & {_ALL_CELLS})"


def has_winning_line(board: str) -> str:
    """Check whether either side occupies a full row, column or diagonal."""
    masks = (
        f"{mask << shift}L" for mask in _WINNING_LINE_MASKS for shift in (0, CELL_COUNT)
    )
    return "({})".format(" OR ".join(f"({board} & {mask}) = {mask}" for mask in masks))


def column_cells(column: str | int) -> str:
    return f"shiftleft({LEFT_COLUMN}L, {column} - 1)"


def playable_cells(board: str) -> str:
    """Return a mask of the lowest empty cell in each column that isn't full."""
    occupied = f"({board} | shiftright({board}, {CELL_COUNT}))"
    return f"((shiftleft({occupied}, {GRID_WIDTH}) | {BOTTOM_ROW}) & ~{occupied} & {_ALL_CELLS})"


def completing_cells(cell_mask: str) -> str:
    """Return a mask of the cells, empty or not, that would each complete a line in `cell_mask`."""
    gaps = (f"~{cell_mask} & {line_mask}" for line_mask in _WINNING_LINE_MASKS)
    return "({})".format(
        " | ".join(f"if(bit_count({gap}) = 1, {gap}, 0)" for gap in gaps)
    )


def drop_disc(board: str, column_mask: str, side: int) -> str:
    """Return the board after `side` plays in the masked column. A full column is a no-op."""
    return f"({board} | shiftleft({playable_cells(board)} & {column_mask}, {CELL_COUNT * side}))"


def mirror_board(board: str) -> str:
    """Flip the board horizontally."""
    left_edges = LEFT_COLUMN << CELL_COUNT | LEFT_COLUMN
    mirrored_columns = (
        f"shiftleft(shiftright({board}, {column}) & {left_edges}, {GRID_WIDTH - 1 - column})"
        for column in range(GRID_WIDTH)
    )
    return "({})".format(" | ".join(mirrored_columns))


def format_board(board: str) -> str:
    """Format a board as 16 characters, bottom row first: 'x' first mover, 'o' opponent, '.' empty.

    Each side's bits are read as a decimal number; their weighted sum has one digit per cell.
    """
    first, second = (
        f"CAST(bin({side_cells(board, side)}) AS BIGINT)" for side in (0, 1)
    )
    digits = f"reverse(CAST({first} + 2 * {second} AS STRING))"
    return f"translate(rpad({digits}, {CELL_COUNT}, '0'), '012', '.xo')"
