"""Counts that describe how much a text looks like prose. Built-in expressions only, within one row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.corpus import ASCII_WHITE_SPACE_CLASS, let, text_or_empty

_PLAIN_WORD = r"[\x22'(\[«“‘„¿¡]?+\p{L}[a-z\p{Ll}\p{Lo}\p{M}'’-]*+[.,;:!?…।]?+(?:[\x22)\]»”][.,;:!?]?+)?+"
# Skips plain words, so that its group is the next word of another kind.
_NEXT_ODD_WORD = rf"\G[{ASCII_WHITE_SPACE_CLASS}]*+(?:{_PLAIN_WORD}(?:[{ASCII_WHITE_SPACE_CLASS}]++|\z))*+([^{ASCII_WHITE_SPACE_CLASS}]*+)"
_SENTENCE_END = r"[.!?।](?<=[\p{Ll}\p{Lo}\p{M}].)(?: [\p{Lu}\p{Lo}]|\r?\n|\z)"

# Each of these signals counts the matches of its pattern. No plain word has any, so only the others are searched.
_NOISE_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_letterless_words": r"(?<![^ ])[^ \p{L}]++(?![^ ])",
    "n_capital_runs": r"\p{Lu}\p{Lu}+",
    "n_exclamations": r"[!?][!?]+",
}

# The commonest function words of English, Spanish, French, German, Portuguese and Italian.
STOP_WORDS = """
    the of and to a in is that it for with as was on be by this are from have
    de la que el en y los se del las un por con no una su para es al lo
    le les et des du une est dans qui pour pas sur au avec par
    der die und den von zu das mit sich auf für ist im dem nicht ein eine
    o e do da em um uma não os il di che per non della
""".split()


def text_signals(docs: DataFrame, carried: Column) -> DataFrame:
    """One row per document: ``carried`` as the column ``row``, its ``vocabulary``, and the struct ``signals``.

    Words are runs of anything but ASCII white space. The signals are longs, and all 0 for an empty text:

    - ``n_words``, ``n_distinct_words``, and ``word_chars``, the code points in words;
    - ``n_dup_lines``: lines that have a word and equal an earlier line;
    - ``n_repeat_words``: words in any three-word window that the text has twice or more;
    - ``n_stop_words``: how many different function words occur;
    - ``n_symbols``: characters of ``#*$%&|<>``;
    - ``n_odd_words``: words other than lower-case or capitalised letters with ordinary punctuation;
    - ``n_letterless_words``, ``n_capital_runs``, ``n_exclamations`` (such as ``!!``) and ``n_sentences``.
    """
    texts = docs.select(carried.alias("row"), text_or_empty().alias("text"))
    split = texts.withColumns(
        {
            "words": F.regexp_extract_all(
                "text", F.lit(f"[^{ASCII_WHITE_SPACE_CLASS}]+"), 0
            ),
            "odd_words": F.array_remove(
                F.regexp_extract_all("text", F.lit(_NEXT_ODD_WORD)), ""
            ),
        }
    ).withColumn("vocabulary", F.array_distinct("words"))
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(f"[^{ASCII_WHITE_SPACE_CLASS}]")
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_dup_lines": let(
            lines, lambda filled: F.size(filled) - F.size(F.array_distinct(filled))
        ),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_distinct_words": F.size("vocabulary"),
        "n_stop_words": F.size(
            F.array_intersect("vocabulary", F.split(F.lit(" ".join(STOP_WORDS)), " "))
        ),
        "n_sentences": F.regexp_count("text", F.lit(_SENTENCE_END)),
        "n_odd_words": F.size("odd_words"),
        **{
            name: F.regexp_count(F.concat_ws(" ", "odd_words"), F.lit(pattern))
            for name, pattern in _NOISE_PATTERNS.items()
        },
    }
    signals = F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    return split.select("row", "vocabulary", signals.alias("signals"))


def _count_repeated_words(words: Column) -> Column:
    """Sorting hashes, which is quick, rules out most windows. The rest are compared by their words."""

    def hashed(word: Column, start: Column) -> Column:
        window = F.hash(word, F.get(words, start + 1), F.get(words, start + 2))
        return F.shiftleft(window.cast("long"), 32).bitwiseOR(start)

    def spelled(start: Column) -> Column:
        window = F.concat_ws(" ", *(F.get(words, start + at) for at in range(3)))
        return F.struct(window.alias("key"), start.alias("at"))

    suspects = _filter_to_duplicates(
        F.transform(words, hashed), lambda packed: F.shiftright(packed, 32)
    )
    starts = F.transform(
        suspects, lambda packed: packed.bitwiseAND(0xFFFFFFFF).cast("int")
    )
    repeats = _filter_to_duplicates(
        F.transform(starts, spelled), lambda window: window.key
    ).at
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(repeats, lambda at: F.array(at, at + 1, at + 2)))
        )
    )


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their ``key`` with another. Sorting must bring equal keys together."""

    def has_twin(ordered: Column, item: Column, at: Column) -> Column:
        return (key(item) == key(F.get(ordered, at - 1))) | (
            key(item) == key(F.get(ordered, at + 1))
        )

    return let(
        F.sort_array(items),
        lambda ordered: F.filter(ordered, lambda item, at: has_twin(ordered, item, at)),
    )
