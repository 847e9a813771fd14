"""Configuration shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os

from rollbook.llm.bpe import BytePairCodec
from rollbook.llm.mixing import Mixture

MIXTURE = Mixture(weights=(5, 2, 1), volume=1.5, max_repeats=2)


def load_standard_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the 50,257-token byte-level BPE codec. The directory defaults to ``$TOKENIZER_DIR``."""
    return BytePairCodec.load(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
