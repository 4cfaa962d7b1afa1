"""Tokenizer wrappers that split text into words that can be encoded independently.

A word here is a pre-token: the tokenizer never merges across its boundaries. The tokenizer file is read
once on the driver and serialized to the tasks; its size does not depend on the corpus.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cuadre.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

WordEncoder = Callable[[list[str]], list[list[int]]]


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class ByteLevelVocabulary:
    """A byte-level BPE in the JSON format of the ``tokenizers`` library. Truncation and padding are ignored."""

    def __init__(self, path: str | Path):
        self._json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(self._json)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        settings = (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        has_boundary_flags = any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
        if (
            settings != ("ByteLevel", False, True)
            or spec["normalizer"]
            or spec["model"].get("dropout")
            or has_boundary_flags
        ):
            raise ValueError(
                f"{path} is not a plain byte-level BPE, so its words cannot be encoded one by one"
            )
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}

    def words(self, text: Column) -> Column:
        """Pre-tokenize as the library does: isolate added tokens as separate words, then split the rest by regex."""
        pattern = F.lit(self._word_pattern())
        if not self._added:
            return F.regexp_extract_all(text, pattern, 0)
        added_pattern = "|".join(
            map(_escape_regex, sorted(self._added, key=len, reverse=True))
        )
        parts = F.zip_with(
            F.split(text, added_pattern),
            F.regexp_extract_all(text, F.lit(added_pattern), 0),
            lambda part, token: F.concat(
                F.regexp_extract_all(part, pattern, 0), F.array_compact(F.array(token))
            ),
        )
        return F.when(text.rlike(added_pattern), F.flatten(parts)).otherwise(
            F.regexp_extract_all(text, pattern, 0)
        )

    def encoder(self) -> WordEncoder:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda words: [
            tokenizer.encode(word, add_special_tokens=False).ids for word in words
        ]

    def pieces(self) -> dict[int, bytes]:
        """Map token ids to bytes. The file stores printable bytes as is and remaps the rest starting at U+0100."""
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = {
            256 + offset: byte for offset, byte in enumerate(remapped_bytes)
        }
        vocab = json.loads(self._json)["model"]["vocab"]
        return {
            token_id: (
                token.encode()
                if token in self._added
                else token.translate(byte_decoder).encode("latin-1")
            )
            for token, token_id in (vocab | self._added).items()
        }

    def strings(self) -> dict[int, str]:
        """Map token ids to text. Incomplete UTF-8 sequences decode to U+FFFD."""
        return {
            token_id: piece.decode(errors="replace")
            for token_id, piece in self.pieces().items()
        }

    def _word_pattern(self) -> str:
        """Build the byte-level split regex for the JVM, which may use an older Unicode version than the library.

        Code points that are unassigned in the JVM are classified by probing the library's pre-tokenizer.
        """
        split = Tokenizer.from_str(self._json).pre_tokenizer.pre_tokenize_str
        chars = "".join(
            chr(code_point)
            for code_point in range(0x100, 0x40000)
            if not 0xD800 <= code_point < 0xE000
        )
        ranges = [(chars[start], chars[end - 1]) for _, (start, end) in split(chars)]

        def build_char_class(sample: str, category: str) -> str:
            spans = "".join(
                f"{_escape_regex(a)}-{_escape_regex(b)}"
                for a, b in ranges
                if len(split(sample + a)) == 1
            )
            return rf"\p{{{category}}}[\p{{Cn}}&&[{spans}]]"

        letter = build_char_class("a", "L")
        number = build_char_class("1", "N")
        space = r"\p{IsWhite_Space}"
        return (
            f"'(?:s|t|re|ve|m|ll|d)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
            f"|{space}+(?![^{space}])|{space}+"
        )


class PieceVocabulary:
    """A SentencePiece model whose only normalization is adding a leading space. Words start at runs of spaces."""

    _SPACE = "▁"

    def __init__(self, path: str | Path):
        self._model = Path(path).read_bytes()
        sample = " Aﬁ  é\t \n "
        preserves_text = (
            self._processor().normalize(sample).replace(self._SPACE, " ")
            == f" {sample}"
        )
        if not preserves_text or any(
            " " in token.lstrip(" ") for token in self.strings().values()
        ):
            raise ValueError(
                f"{path} rewrites text or merges across spaces, so its words cannot be encoded one by one"
            )

    def words(self, text: Column) -> Column:
        prefixed = F.when(text == "", "").otherwise(
            F.concat(F.lit(" "), F.replace(text, F.lit(self._SPACE), F.lit(" ")))
        )
        return F.regexp_extract_all(prefixed, F.lit(" +[^ ]*"), 0)

    def encoder(self) -> WordEncoder:
        processor = self._processor()
        space_ids = [processor.piece_to_id(self._SPACE)]
        # SentencePiece restores the stripped leading space unless the input is empty.
        return lambda words: [
            ids or space_ids
            for ids in processor.encode(
                [word.removeprefix(" ") for word in words], num_threads=1
            )
        ]

    def strings(self) -> dict[int, str]:
        processor = self._processor()
        return {
            i: processor.id_to_piece(i).replace(self._SPACE, " ")
            for i in range(processor.get_piece_size())
        }

    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)


def load_vocabulary(path: str | Path) -> ByteLevelVocabulary | PieceVocabulary:
    return (
        PieceVocabulary(path)
        if Path(path).suffix == ".model"
        else ByteLevelVocabulary(path)
    )


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(char):X}}}" for char in text)
