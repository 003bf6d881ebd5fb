"""Loading public tokenizer files in Spark tasks.

The driver reads the file once; its bytes travel with the function, so the
executors need no copy of the folder.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from typing import Any


@dataclass(frozen=True)
class TokenizerFile:
    """A vocabulary file: ``.json`` for the tokenizers library, ``.model`` for sentencepiece."""

    kind: str
    data: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> TokenizerFile:
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        kind = os.path.splitext(name)[1]
        if kind not in (".json", ".model"):
            raise ValueError(f"no library reads {name}")
        with open(path, "rb") as file:
            return cls(kind, file.read())

    def load(self) -> Any:
        """The library's tokenizer; one for each Python worker."""
        return _load(self)


@lru_cache(maxsize=4)
def _load(file: TokenizerFile) -> Any:
    if file.kind == ".model":
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=file.data)
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    return tokenizers.Tokenizer.from_buffer(file.data)
