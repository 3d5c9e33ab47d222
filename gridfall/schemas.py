"""Explicit schemas for the feeds and warehouse tables. Schema inference is never used."""

MOVE_FIELDS = ("game_id", "player_id", "move_number", "grid_column", "result")
TIMESTAMP_COLUMN = "create_timestamp"
QUALITY_FLAG_COLUMN = "passed_data_quality_check"

RAW_MOVE_SCHEMA = "game_id string, player_id string, move_number string, grid_column string, result string"
TYPED_MOVE_SCHEMA = (
    "game_id string, player_id string, move_number int, grid_column int, result string"
)
VERBATIM_TYPE = "struct<json: string, keys: array<string>>"
PLAYER_RECORD_SCHEMA = f"player_id string, details variant, verbatim {VERBATIM_TYPE}"
API_RESPONSE_SCHEMA = (
    "realm_id bigint, page_number bigint, http_status int, body string"
)

FEED_SCHEMAS = {
    "game_moves": f"{RAW_MOVE_SCHEMA}, {TIMESTAMP_COLUMN} timestamp_ntz",
    "player_blobs": f"player_blob string, {TIMESTAMP_COLUMN} timestamp_ntz",
    "load_runs": "load_id bigint, started_at timestamp_ntz, replace_existing boolean",
    "move_lines": "load_id bigint, file_id bigint, line_number bigint, line string",
    "player_pages": f"load_id bigint, {API_RESPONSE_SCHEMA}",
    "live_moves": (
        f"message_id bigint, {RAW_MOVE_SCHEMA}, played_at timestamp_ntz, received_at timestamp_ntz"
    ),
}

WAREHOUSE_SCHEMAS = {
    "stage.game_data": f"{RAW_MOVE_SCHEMA}, {TIMESTAMP_COLUMN} timestamp_ntz, {QUALITY_FLAG_COLUMN} boolean",
    "stage.player_blobs": f"player_blob string, {TIMESTAMP_COLUMN} timestamp_ntz",
    "stage.player_info": (
        f"{PLAYER_RECORD_SCHEMA}, verbatim_profile {VERBATIM_TYPE}, {TIMESTAMP_COLUMN} timestamp_ntz, {QUALITY_FLAG_COLUMN} boolean"
    ),
    "prepared.game_data": f"{TYPED_MOVE_SCHEMA}, {TIMESTAMP_COLUMN} timestamp_ntz",
    "prepared.player_info": f"{PLAYER_RECORD_SCHEMA}, {TIMESTAMP_COLUMN} timestamp_ntz",
    "error.game_data": f"{RAW_MOVE_SCHEMA}, {TIMESTAMP_COLUMN} timestamp_ntz",
    "error.player_info": f"{PLAYER_RECORD_SCHEMA}, {TIMESTAMP_COLUMN} timestamp_ntz",
}
