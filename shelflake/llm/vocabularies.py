"""Tokenizer files, read once on the driver and shipped with tasks so executors need no local copy."""

from __future__ import annotations

import os
from pathlib import Path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_vocabulary(filename: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file as bytes. `folder` defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(folder, filename).read_bytes()
