"""Default settings. Every function that uses one also takes it as a parameter."""

from types import MappingProxyType

SEED = 42

# Preparation: maximum response length, histogram bucket width, split ratios.
MAX_OUTPUT_WORDS = 400
BUCKET_WIDTH = 10
SPLIT_WEIGHTS = MappingProxyType({"train": 0.8, "validation": 0.1, "test": 0.1})
SPLITS = tuple(SPLIT_WEIGHTS)
HELD_OUT_SPLITS = ("validation", "test")

# Training: tokens per sequence, records per batch, batches per optimizer step, adapter settings.
EOS_TOKEN = "<|endoftext|>"
CONTEXT_LENGTH = 2048
BATCH_SIZE = 2
ACCUMULATION = 4
ADAPTER_RANK = 16
ADAPTER_ALPHA = 16
PREVIEW_CHARS = 300

# Generation: maximum completion length, sampling temperature, stop sequence.
MAX_NEW_TOKENS = 200
TEMPERATURE = 0.7
STOP_TEXT = "<|eot_id|>"

# Streaming: maximum number of input files per micro-batch.
FILES_PER_BATCH = 1000
