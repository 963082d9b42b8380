"""Explicit input schemas, which let jobs skip schema inference."""

VIEWING_RECORD = "_id string, _source struct<Contract: string, AppName: string, TotalDuration: bigint>"
VIEWING_LOG = f"file_name string, {VIEWING_RECORD}"
VIEWING_LINES = (
    "line_id bigint, file_name string, received_at timestamp_ntz, line string"
)
SEARCH_RECORD = "searched_at timestamp_ntz, user_id string, keyword string"
SEARCH_LOG = f"folder string, {SEARCH_RECORD}"
KEYWORD_LIST = "keyword string"
LABEL_LINES = "line_no bigint, line string"
RESPONSE_LOG = (
    "call_id bigint, batch_id string, finished_at timestamp_ntz, keywords array<string>, "
    "response string, error string"
)

# Schemas of the Parquet tables in a data folder, keyed by table name.
TABLES = {
    "viewing_log": VIEWING_LOG,
    "viewing_lines": VIEWING_LINES,
    "search_log": SEARCH_LOG,
    "keyword_list": KEYWORD_LIST,
    "label_lines": LABEL_LINES,
    "response_log": RESPONSE_LOG,
}
