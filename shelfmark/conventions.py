"""Taxonomy constants and defaults shared by all jobs."""

# A category code has one two-character segment per level. Codes may have fewer than DEPTH
# segments; missing levels are assigned the class UNKNOWN.
DEPTH = 5
SEGMENT_WIDTH = 2
UNKNOWN = "UNKNOWN"

LEVELS = range(1, DEPTH + 1)
LEVEL_COLUMNS = [f"level_{level}" for level in LEVELS]

# Dataset split names.
TRAIN = "train"
VALIDATION = "validation"
UNSEEN = "unseen_categories"
SPLITS = (TRAIN, VALIDATION, UNSEEN)

# Default random seed, samples per batch and token ids per text.
SEED = 42
BATCH_SIZE = 128
SEQUENCE_LENGTH = 32
