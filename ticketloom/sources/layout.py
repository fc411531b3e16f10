"""Names of the output subfolders shared between jobs."""

MODEL_FOLDER = "priority_model"
INDEX_FOLDER = "knowledge_index"
REPLY_FOLDER = "model_replies"
