"""Locate and load the vocabulary files of public tokenizers."""

import os
from pathlib import Path
from typing import NamedTuple

from ordermill.validation import require

_WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_CONTINUATION_PREFIX = b"##"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    require(bool(directory), f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class WordPieces(NamedTuple):
    """The word-initial and continuation pieces of a vocabulary, encoded as UTF-8."""

    opening: frozenset[bytes]
    continuing: frozenset[bytes]


def read_word_pieces(path: str) -> WordPieces:
    """Load a SentencePiece `.model`, or a WordPiece vocabulary with one piece per line and `##` marking continuations."""
    if path.endswith(".model"):
        return _read_sentencepiece(path)
    lines = Path(path).read_bytes().split()
    return WordPieces(
        frozenset(line for line in lines if not line.startswith(_CONTINUATION_PREFIX)),
        frozenset(
            line.removeprefix(_CONTINUATION_PREFIX)
            for line in lines
            if line.startswith(_CONTINUATION_PREFIX)
        ),
    )


def _read_sentencepiece(path: str) -> WordPieces:
    """Load the pieces of a SentencePiece model. Byte-fallback pieces may appear anywhere in a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    initial_pieces, continuation_pieces = set(), set()
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            byte = bytes([int(piece.strip("<>"), 16)])
            initial_pieces.add(byte)
            continuation_pieces.add(byte)
        elif (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or _WORD_START_MARKER in piece[1:]
        ):
            continue
        elif piece.startswith(_WORD_START_MARKER):
            initial_pieces.add(piece[1:].encode())
        else:
            continuation_pieces.add(piece.encode())
    return WordPieces(frozenset(initial_pieces), frozenset(continuation_pieces))
