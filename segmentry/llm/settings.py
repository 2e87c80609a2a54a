"""Production settings shared by the corpus jobs and the corpus pipeline."""

from segmentry.llm.mixing import MixtureConfig

N_SHARDS = 8
MIN_COSINE = 0.95
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
# Web text has one paragraph per line, and duplicate passages can be pasted mid-paragraph.
DEDUP_UNIT = "sentence"
# Detects every duplicate passage of 50 words, allowing for up to 15 unmatched words at each end.
# Duplicates of whole lines are removed regardless of length.
MIN_DUPLICATE_WORDS = 20
MIXTURE = MixtureConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
N_BEST = 4
