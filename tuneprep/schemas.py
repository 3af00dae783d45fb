"""Column names and explicit schemas. JSON readers never use schema inference."""

FIELDS = ("instruction", "input", "output")
REQUIRED_FIELDS = ("instruction", "output")
LENGTH_COLUMNS = ("instruction_len", "input_len", "output_len")
PREPARED_COLUMNS = (*FIELDS, "text", *LENGTH_COLUMNS)

RECORD_SCHEMA = "instruction string, input string, output string"
PREPARED_SCHEMA = (
    f"{RECORD_SCHEMA}, text string, instruction_len int, input_len int, output_len int"
)
REQUEST_SCHEMA = "model string, prompt string, stream boolean"

# Input schemas by table name. The first column of each table is its entity identifier.
TABLE_SCHEMAS = {
    "instruction_records": f"record_id bigint, source string, created_at timestamp, {RECORD_SCHEMA}",
    "raw_json_files": "file_id bigint, path string, uploaded_at timestamp, content string",
    "raw_json_lines": "line_id bigint, path string, line string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "documents": "doc_id bigint, text string",
    "prompts": "prompt_id bigint, submitted_at timestamp, instruction string, input string",
    "request_log": "request_id bigint, received_at timestamp, body string",
    "model_outputs": (
        "output_id bigint, prompt_id bigint, model string, finished_at timestamp, "
        "input_ids array<int>, output_ids array<int>"
    ),
    "served_models": (
        "model string, weight_set string, temperature double, num_ctx int, "
        "stop_text string, system_prompt string"
    ),
    "model_weights": "weight_set string, slot int, next_token int, logit double",
    "pretrained_model": "token int, bias double, down array<double>, up array<double>",
}
