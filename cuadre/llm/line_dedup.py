"""Remove lines that repeat, exactly or nearly, anywhere in a corpus. Built-in expressions only.

Near copies are found by a segment-partition edit join (Li et al., "Pass-Join", VLDB 2011). A line is cut
into one segment more than the edits allowed, so every near copy holds one of them unchanged, close to where
it stood. Only the substrings at those few places are looked up, in an index by line length and segment.
Lines of nearly one length are cut alike, so that one lookup serves all those lengths.
Long lines are joined a second time with words in place of code points, so that a changed word is one edit.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.columns import evaluate_once, all_not_null
from cuadre.llm.corpus import (
    ASCII_WHITE_SPACE_CLASS,
    checkpoint,
    document_key,
    text_or_empty,
    unpack_documents,
)
from cuadre.llm.edit_distance import (
    array_sketch,
    bounded_array_distance,
    bounded_edit_distance,
    gram_sketch,
    may_be_within_distance,
)
from cuadre.operators.joins import lookup_join, prefilter_by_keys
from cuadre.runtime import repartition_for_parallelism

MAX_EDITS = 2
MIN_CHARS = 20
MIN_WORDS = 40
TILE_ROWS = 1024


def dedup_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_lines``, ``n_removed``, the ``text`` that is left, and ``removed``.

    A line goes if an earlier line, by document and then by line number, is equal to it, or if both have
    ``min_chars`` code points and are at most ``max_edits`` edits apart, or if both have ``min_words`` words and
    at most ``max_edits`` words were inserted, deleted or replaced. Lines end at ``\\n`` and are compared
    without their outer ASCII white space. Blank lines stay, and an empty text has no lines. Rows that repeat
    both id and text are one document and get the same result.

    ``removed`` lists ``(line_no, source_doc_id, source_line_no)``: each line that went, numbered from 0, with
    the earliest line that it repeats.
    """
    edited = _apply_removals(
        docs.select("doc_id", "text"), max_edits, min_chars, min_words
    )
    text = text_or_empty("row.text")
    return edited.select(
        "row.doc_id",
        F.when(text == "", 0).otherwise(F.size("lines")).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("rest", text).alias("text"),
        F.coalesce("removed", F.array()).alias("removed"),
    )


def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """The documents without the lines that ``dedup_lines`` removes. One that is left blank by this goes too."""
    edited = _apply_removals(docs, max_edits, min_chars, min_words).select(
        "row", evaluate_once(F.col("rest"), "rest")
    )
    return unpack_documents(
        edited.filter(F.isnull("rest") | F.col("rest").rlike(r"\S")), F.col("rest")
    )


def similar_lines(
    lines: DataFrame, max_edits: int = MAX_EDITS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Every pair ``(line_id, other_id, distance)`` of ``lines`` within ``max_edits``, each pair once.

    ``lines`` has a unique ``line_id`` and distinct values of ``line``, longer than twice ``max_edits``.
    The index holds hashes and ids only; texts are fetched just for the lines that share a segment.
    """
    members = _shared_segments(lines, max_edits)
    suspects = _semi_join_lines(lines, members)
    suspects = checkpoint(
        suspects.select("line_id", "line", gram_sketch(F.col("line")).alias("sketch")),
        "suspects",
    )
    sketched = lookup_join(
        members,
        suspects.select("line_id", F.length("line").alias("length"), "sketch"),
        ["line_id"],
    )
    pairs = _candidate_pairs(
        checkpoint(sketched, "segment-members"), max_edits, tile_rows
    ).distinct()

    pairs = _join_line_texts(pairs, suspects)
    distance = bounded_edit_distance(F.col("line"), F.col("other"), max_edits)
    return pairs.select(
        "line_id", "other_id", evaluate_once(distance, "distance")
    ).filter(F.col("distance") <= max_edits)


def _find_word_edit_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """``(line_id, first)``: for each line within ``max_edits`` words of earlier ones, where the earliest stands.

    Each line first tries the earliest line under each of its keys, and is then paired only with lines before
    the best of those. A crowd of near copies thus costs a few distances a line, not one a pair.
    """
    members = _shared_segments(lines, max_edits, by_words=True)
    words = _words("line")
    # From here on ``line_id`` rises with a line's place in the corpus.
    ordered = (
        _semi_join_lines(lines, members)
        .withColumnRenamed("line_id", "given_id")
        .orderBy("first")
    )
    numbering = {
        "line_id": F.monotonically_increasing_id(),
        "length": F.size(words),
        "sketch": array_sketch(words),
    }
    suspects = checkpoint(ordered.withColumns(numbering), "long-suspects")
    sketches = suspects.select("given_id", *numbering)
    sketched = lookup_join(
        members.withColumnRenamed("line_id", "given_id"), sketches, ["given_id"]
    )
    members = checkpoint(sketched.drop("given_id"), "word-members")

    def close(pairs: DataFrame) -> DataFrame:
        distance = evaluate_once(
            bounded_array_distance(words, _words("other"), max_edits), "distance"
        )
        measured = _join_line_texts(pairs.distinct(), suspects).select(
            "line_id", "other_id", distance
        )
        return measured.filter(F.col("distance") <= max_edits).drop("distance")

    earliest = F.min("other_id").alias("other_id")
    led = lookup_join(
        members,
        members.groupBy("key").agg(F.min("line_id").alias("leader")),
        ["key"],
        "left",
    )
    guesses = led.filter("leader < line_id").select(
        "line_id", F.col("leader").alias("other_id")
    )
    found = checkpoint(close(guesses).groupBy("line_id").agg(earliest), "close-leaders")
    marked = lookup_join(led, found.toDF("line_id", "known"), ["line_id"], "left")
    bound = F.coalesce("known", "line_id")
    open_keys = marked.filter(F.col("leader") < bound).select("key").distinct()
    unsettled = checkpoint(
        lookup_join(marked, open_keys, ["key"], "left_semi"), "unsettled-members"
    )
    pairs = _candidate_pairs(unsettled, max_edits, TILE_ROWS, bound)
    pairs = pairs.select(
        F.greatest(*pairs.columns).alias("line_id"),
        F.least(*pairs.columns).alias("other_id"),
    )
    links = found.union(close(pairs))
    places = suspects.select(F.col("line_id").alias("other_id"), "first")
    sources = lookup_join(
        links.groupBy("line_id").agg(earliest), places, ["other_id"], "left"
    )
    return lookup_join(sources, sketches, ["line_id"], "left").select(
        F.col("given_id").alias("line_id"), "first"
    )


def _words(name: str) -> Column:
    """Most lines have single spaces only, and splitting at one character needs no regular expression."""
    return F.when(_is_single_spaced(name), F.split(name, " ")).otherwise(
        F.split(name, f"[{ASCII_WHITE_SPACE_CLASS}]+")
    )


def _is_single_spaced(name: str) -> Column:
    return ~reduce(or_, (F.col(name).contains(blank) for blank in ("  ", *"\t\v\f\r")))


def _trim_if_needed(line: Column) -> Column:
    """Trimming walks the whole line, so it is done only where there is something to trim."""
    blanks = " \t\v\f\r"
    is_padded = reduce(
        or_, (line.startswith(blank) | line.endswith(blank) for blank in blanks)
    )
    return F.when(is_padded, F.btrim(line, F.lit(blanks))).otherwise(line)


def _semi_join_lines(lines: DataFrame, members: DataFrame) -> DataFrame:
    """The ``lines`` that are ``members``. Few are, so the texts of most others are sieved out before the shuffle."""
    likely, _ = prefilter_by_keys(lines, members, ["line_id"])
    return likely.join(
        members.select("line_id").distinct().hint("shuffle_hash"),
        "line_id",
        "left_semi",
    )


def _join_line_texts(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    texts = lines.select("line_id", "line")
    return lookup_join(
        lookup_join(pairs, texts, ["line_id"], "left"),
        texts.toDF("other_id", "other"),
        ["other_id"],
        "left",
    )


def _apply_removals(
    docs: DataFrame, max_edits: int, min_chars: int, min_words: int
) -> DataFrame:
    """Each ``row`` with its ``lines``, and, if it loses any, ``removed`` and the ``rest`` of its text."""
    if min(min_chars, min_words) <= 2 * max_edits:
        raise ValueError(
            "min_chars and min_words must exceed twice max_edits, or a segment could be empty"
        )
    rows = docs.select(document_key().alias("document"), F.struct("*").alias("row"))
    joined = rows.join(
        _find_removals(docs, max_edits, min_chars, min_words), "document", "left"
    )
    staying = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed.line_no"
    )
    rest = F.array_join(
        F.transform(staying, lambda number: F.get("lines", number)), "\n"
    )
    return joined.withColumn(
        "lines", F.split(text_or_empty("row.text"), "\n")
    ).withColumn("rest", rest)


def _find_removals(
    docs: DataFrame, max_edits: int, min_chars: int, min_words: int
) -> DataFrame:
    """For each ``document`` that loses lines, the list ``removed``."""
    split = docs.select(
        document_key().alias("document"), F.split(text_or_empty(), "\n").alias("lines")
    )
    numbered = split.select(
        "document", F.posexplode_outer("lines").alias("line_no", "line")
    )
    trimmed = evaluate_once(_trim_if_needed(F.col("line")), "line")
    occurrences = numbered.select(
        F.struct("document", "line_no").alias("place"), trimmed
    ).filter(F.col("line") != "")

    # Equal lines fold together before the shuffle, so a line that is everywhere costs one row per task.
    # They are sorted for that, and the hash spares the sort nearly all comparisons of texts.
    occurrences = occurrences.withColumn("hash", F.xxhash64("line"))
    distinct = occurrences.groupBy("hash", "line").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    distinct = distinct.withColumn(
        "is_long", F.col("line").rlike(rf"\A(?:\S++\s++){{{min_words - 1}}}+")
    )
    distinct = checkpoint(
        distinct.withColumn("line_id", F.monotonically_increasing_id()),
        "distinct-lines",
    )

    links = similar_lines(
        distinct.filter(F.substring("line", min_chars, 1) != ""), max_edits
    )
    both_ways = links.selectExpr(
        "stack(2, line_id, other_id, other_id, line_id) AS (line_id, other_id)"
    )
    neighbours = lookup_join(
        both_ways,
        distinct.select(F.col("line_id").alias("other_id"), "first"),
        ["other_id"],
        "left",
    )
    reworded = _find_word_edit_duplicates(
        distinct.filter("is_long").select("line_id", "line", "first"), max_edits
    )
    neighbours = neighbours.select("line_id", "first").union(reworded)
    nearest = checkpoint(
        neighbours.groupBy("line_id").agg(F.min("first").alias("neighbour")),
        "near-lines",
    )

    digest = F.unhex(F.sha2("line", 224)).alias("digest")
    # A line without copies stands at ``first`` alone, so only the others are looked up among the occurrences.
    copied = F.when(F.col("copies") > 1, digest).alias("digest")
    known = distinct.select("line_id", "hash", copied, "first").join(
        nearest, "line_id", "left"
    )
    repeated = known.filter("digest IS NOT NULL OR neighbour < first")
    earliest = F.least("first", "neighbour").alias("source")
    sources = checkpoint(
        repeated.select("hash", "digest", "first", earliest), "sources"
    )
    single = sources.filter(F.isnull("digest")).select(
        F.col("first").alias("place"), "source"
    )
    with_copies = sources.filter(all_not_null("digest"))
    likely, _ = prefilter_by_keys(occurrences, with_copies, ["hash"])
    several = lookup_join(
        likely.select(digest, "place"),
        with_copies.select("digest", "source"),
        ["digest"],
    )
    later = several.select("place", "source").union(single).filter("place > source")
    removal = F.struct(
        "place.line_no",
        F.col("source.document.doc_id").alias("source_doc_id"),
        F.col("source.line_no").alias("source_line_no"),
    )
    removals = later.groupBy("place.document").agg(
        F.sort_array(F.collect_set(removal)).alias("removed")
    )
    return checkpoint(removals, "removed-lines")


def _segment_keys(
    lines: DataFrame,
    max_edits: int,
    lookups: list[tuple[int, int, int]],
    by_words: bool,
) -> DataFrame:
    """``(key, line_id, indexed)`` for each line and each ``(segment, gap, shift)``.

    The key is that of the segment of a line ``gap`` units shorter, were it found here moved by ``shift``.
    With neither gap nor shift it is the line's own, ``indexed``. Segments are as long as those of the line's
    ``_cut_length`` and the last is taken from the end, so most lookups equal that of the gap before and are left out.
    """
    places = ", ".join(
        f"({segment}L AS segment, {gap} AS gap, {shift} AS shift, "
        f"{(segment, gap - 1, shift - (segment == max_edits)) in lookups} AS follows)"
        for segment, gap, shift in lookups
    )
    units = F.col("units")
    size = F.col("size")
    segment = F.col("segment")
    split = lines.select(
        "line_id",
        (_words("line") if by_words else F.col("line").cast("binary")).alias("units"),
    )
    sized = split.withColumn(
        "size", F.size(units) if by_words else F.length(units.cast("string"))
    )
    length = _bucketed_length(size - F.col("gap"))
    start, end = (
        (length * cut / (max_edits + 1)).cast("int") for cut in (segment, segment + 1)
    )
    at = start + F.when(segment == max_edits, size - length).otherwise(F.col("shift"))
    count = end - start
    piece = (
        F.slice(units, at + 1, count)
        if by_words
        else _substring(units, size, at + 1, count)
    )
    key = F.xxhash64(length, segment, piece)
    is_repeat = F.col("follows") & (length == _bucketed_length(size - F.col("gap") + 1))
    placed = sized.selectExpr("*", f"inline(array({places}))").filter(~is_repeat)
    return placed.select(
        key.alias("key"), "line_id", F.expr("gap = 0 AND shift = 0").alias("indexed")
    )


def _bucketed_length(size: Column) -> Column:
    """A line's length, rounded down by less than a tenth. Any cut finds all near copies, if both lines agree on it."""
    return size - size % F.when(size >= 64, 8).when(size >= 32, 4).otherwise(1)


def _substring(utf8: Column, size: Column, start: Column, count: Column) -> Column:
    """The bytes of a substring of a text of ``size`` code points. In ASCII they are found without a scan."""
    scanned = F.substr(utf8.cast("string"), start, count).cast("binary")
    return F.when(F.octet_length(utf8) == size, F.substr(utf8, start, count)).otherwise(
        scanned
    )


def _shared_segments(
    lines: DataFrame, max_edits: int, by_words: bool = False
) -> DataFrame:
    """``(key, line_id, indexed)`` for the segments that another line's probe finds, and for those probes.

    Some matching segment has no more edits to its left than segments, nor to its right, which bounds its shift.
    """
    segments = range(max_edits + 1)
    probes = [
        (segment, gap, shift)
        for gap in range(max_edits + 1)
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(gap - shift) <= max_edits - segment
    ]
    keys = _segment_keys(lines, max_edits, probes, by_words)
    if by_words:
        # Splitting the lines into words a second time would cost more than keeping their keys.
        keys = checkpoint(keys, "word-keys")
        own = keys.filter("indexed")
    else:
        own = _segment_keys(
            lines, max_edits, [(segment, 0, 0) for segment in segments], by_words
        )
    index = own.groupBy("key").agg(F.min("line_id").alias("owner"))
    hits = lookup_join(keys, index, ["key"], "left")
    hits = checkpoint(hits.filter("line_id != owner"), "segment-hits")
    owners = hits.select("key", "owner", F.lit(True)).distinct()
    return hits.select("key", "line_id", "indexed").union(owners)


def _candidate_pairs(
    members: DataFrame, max_edits: int, tile_rows: int, bound: Column | None = None
) -> DataFrame:
    """The ``(line_id, other_id)`` whose sketches allow a match, as often as they meet under a key.

    A crowded key is cut into a grid of tiles with about ``tile_rows`` lines on a side, which go to different
    tasks. Sketches are compared inside the join, so lines that merely share boilerplate never become a row.
    With ``bound``, a member meets only those of the lesser ids that are below its bound.
    """
    grids = members.groupBy("key").agg(
        F.ceil(F.count_if("indexed") / tile_rows).alias("rows"),
        F.ceil(F.count("*") / tile_rows).alias("columns"),
    )
    members = lookup_join(members, grids, ["key"], "left").withColumn(
        "bound", F.col("line_id") if bound is None else bound
    )

    def dealt(side: DataFrame, own: str, every: str) -> DataFrame:
        return side.withColumn(
            own, F.pmod(F.xxhash64("line_id"), F.col(own))
        ).withColumn(every, F.explode(F.sequence(F.lit(0), F.col(every) - 1)))

    tile = ["key", "rows", "columns"]
    indexed = dealt(members.filter("indexed"), "rows", "columns")
    probing = dealt(members, "columns", "rows").select(
        *tile,
        F.struct("length", "line_id").alias("other"),
        F.col("sketch").alias("other_sketch"),
        F.col("bound").alias("other_bound"),
    )
    met = (
        repartition_for_parallelism(indexed, *tile)
        .hint("merge")
        .join(repartition_for_parallelism(probing, *tile), tile)
    )
    close = may_be_within_distance(F.col("sketch"), F.col("other_sketch"), max_edits)
    ordered = (F.struct("length", "line_id") < F.col("other")) & (
        F.col("other.length") - F.col("length") <= max_edits
    )
    needed = F.expr(
        "if(line_id > other.line_id, other.line_id < bound, line_id < other_bound)"
    )
    return met.filter(close & ordered & needed).select(
        "line_id", F.col("other.line_id").alias("other_id")
    )
