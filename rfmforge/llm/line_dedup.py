"""Lines that repeat across a corpus, exactly or nearly, reduced to one occurrence.

Everything here is made of Spark's own functions.
"""

from __future__ import annotations

import functools
import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import materialize
from .components import connected_groups

#: Up to this many rows of four short columns are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 300_000
#: Of a line's longest words, each two together are a block.  If a fifth of the words is changed anywhere, at least two
#: of the five are left in 99% of the lines, and long words are rare enough that other lines seldom have the same two.
LONGEST = 5
#: Of the bits of two lines' SimHashes, at most this share may differ.  With a fifth of the words changed, a fifth differs on average.
MOST_BITS = 0.36
#: Each SimHash has this many numbers of 64 bits.
PRINTS = 2
#: A line's id has the number of words, up to ``MOST_WORDS``, in its low bits.
WORD_BITS = 11
MOST_WORDS = (1 << WORD_BITS) - 1
#: Bits of the table that tells which rows a join can need, at most 8 MB.
FILTER_BITS = 1 << 26


def _normal(line: Column) -> Column:
    """Lower case, with one blank for whatever is neither letter nor digit."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def _marked(rows: DataFrame, wanted: DataFrame, *columns: Column) -> DataFrame:
    """``rows`` with ``__wanted``, which is true wherever ``columns`` have the values of a row of ``wanted``.

    It is seldom true elsewhere.  Rows without it need not be shuffled for a join with ``wanted``, whose
    columns are compared in their order.  What is sent to every task is a table of bits, however long ``wanted`` is.
    """
    def place(of: tuple[Column, ...]) -> Column:
        return F.pmod(F.xxhash64(*of), F.lit(FILTER_BITS)) + 1

    at = wanted.select(place(tuple(F.col(c) for c in wanted.columns)).alias("at"))
    at = at.select(F.bitmap_bucket_number("at").alias("__bucket"), F.bitmap_bit_position("at").alias("bit"))
    bits = at.repartition("__bucket").groupBy("__bucket").agg(F.bitmap_construct_agg("bit").alias("__bits"))
    rows = rows.withColumn("__at", place(columns)).withColumn("__bucket", F.bitmap_bucket_number("__at"))
    bit = F.bitmap_bit_position("__at")
    byte = F.conv(F.hex(F.substring("__bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(bits), "__bucket", "left").withColumn("__wanted", held).drop("__bucket", "__at", "__bits")


def _close_lengths(p: Column, q: Column, similarity: float) -> Column:
    """Whether lines with these ids have lengths that similar lines can have."""
    n, m = p.bitwiseAND(F.lit(MOST_WORDS)), q.bitwiseAND(F.lit(MOST_WORDS))
    return (F.abs(n - m) <= F.floor(F.greatest(n, m) * (1 - similarity) + 1e-9)) | (F.greatest(n, m) == MOST_WORDS)


def _longest_words(words: Column) -> Column:
    """Hashes of the ``LONGEST`` longest words, in an order that is the same in every line."""
    rank = F.transform(words, lambda w: F.shiftleft(F.least(F.length(w), F.lit(127)).cast("long"), 56).bitwiseOR(F.shiftrightunsigned(F.xxhash64(w), 8)))
    return F.transform(F.slice(F.sort_array(rank, asc=False), 1, LONGEST), lambda r: F.hash(r))


def _shared_blocks(lines: DataFrame, similarity: float) -> DataFrame:
    """``block, id, first``: the lines of ``lines(id, longest)`` that have two long words in common with another of close length.

    Sorted by length, the lines with the same two words fall apart into blocks wherever the next one is too long
    to be similar to the one before.  ``first`` is the smallest id of the block.
    """
    pairs = [F.xxhash64(F.get("longest", F.lit(i)), F.get("longest", F.lit(j))) for i, j in itertools.combinations(range(LONGEST), 2)]
    held = lines.select("id", F.explode(F.array_distinct(F.array(*pairs))).alias("block")).repartition("block")
    by_length = Window.partitionBy("block").orderBy("size")
    ordered = held.withColumn("size", F.col("id").bitwiseAND(F.lit(MOST_WORDS)))
    ordered = ordered.select("block", "id", "size", F.lag("id").over(by_length).alias("before"), F.lead("id").over(by_length).alias("after"))
    opens, ends = (~F.coalesce(_close_lengths(F.col("id"), F.col(c), similarity), F.lit(False)) for c in ("before", "after"))
    so_far = by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = ordered.where("before is not null or after is not null").withColumn("opens", opens).withColumn("ends", ends)
    ordered = ordered.withColumn("run", F.last(F.when(F.col("opens"), F.col("id")), ignorenulls=True).over(so_far)).where("not (opens and ends)")
    first = F.min("id").over(Window.partitionBy("block", "run"))
    return ordered.select(F.xxhash64("block", "run").alias("block"), "id", first.alias("first"))


def _fingerprints(lines: DataFrame) -> DataFrame:
    """``id, print0, print1``: the SimHash of each line's words, for ``lines(id, normal)``.

    Words count by their length, so that lines are not alike for their short, common words.
    A bit is set if the words that have it are over half of the total.  Each sum counts two bits, one in either half.
    """
    words = lines.select("id", F.explode(F.split("normal", " ")).alias("word"))
    words = words.select("id", F.least(F.length("word"), F.lit(127)).cast("long").alias("size"), *[F.xxhash64("word", F.lit(i)).alias(f"h{i}") for i in range(PRINTS)])
    both = F.lit((1 << 32) + 1)
    sums = [F.sum(F.shiftrightunsigned(f"h{i}", k).bitwiseAND(both) * F.col("size")).alias(f"s{i}_{k}") for i in range(PRINTS) for k in range(32)]
    counted = words.groupBy("id").agg(F.sum("size").alias("n"), *sums)

    def bits(i: int) -> Column:
        halves = [(F.col(f"s{i}_{k}").bitwiseAND(F.lit((1 << 32) - 1)), k) for k in range(32)]
        halves += [(F.shiftrightunsigned(f"s{i}_{k}", 32), k + 32) for k in range(32)]
        return functools.reduce(Column.bitwiseOR, [F.shiftleft((2 * count > F.col("n")).cast("long"), place) for count, place in halves])

    return counted.select("id", *[bits(i).alias(f"print{i}") for i in range(PRINTS)])


def _word_marks(line: Column) -> Column:
    """The line with one character for each word, drawn from about 53,000 by the word's hash."""
    first, past = 0x100, 0xD000  # below the surrogates
    code = F.transform(F.split(line, " "), lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(w), F.lit(past - first)) + first), 4, "0"))
    return F.decode(F.unhex(F.array_join(code, "")), "UTF-16BE")


def _similar(x: Column, y: Column, similarity: float) -> Column:
    """Whether the edit distance is at most ``1 - similarity`` of the longer text.

    Close texts show it within a narrow band of the distance table, so the
    whole table is only worked out for the others.
    """
    allowed = F.floor(F.greatest(F.length(x), F.length(y)) * (1 - similarity) + 1e-9)
    answer = F.levenshtein(x, y) <= allowed
    for band in (200, 20, 5):
        near = F.levenshtein(x, y, band)
        answer = F.when(near >= 0, near <= allowed).when(allowed <= band, False).otherwise(answer)
    # Every word that the other text lacks takes an edit.
    lacking = F.greatest(*[F.size(F.array_except(F.split(p, ""), F.split(q, ""))) for p, q in ((x, y), (y, x))])
    return F.when(F.abs(F.length(x) - F.length(y)) > allowed, False).when(lacking > allowed, False).otherwise(answer)


def _similar_lines(shared: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: links that join the same lines as all similar pairs within a block of ``shared(block, id, first)`` do.

    ``texts`` has ``key, id, marks`` and the numbers of the SimHash, whose names begin with ``print``.  Every line is compared with the first one
    of its block.  Those similar to it are joined already; only lines unlike
    their first one are compared with the whole block.  Texts are only fetched for
    pairs whose lengths and SimHashes are close.
    """
    names = [c for c in texts.columns if c.startswith("print")]
    prints = texts.select("id", *names)
    few = F.broadcast(prints) if prints.count() <= BROADCAST_ROWS else prints

    def named(prefix: str) -> list[Column]:
        return [F.col(c).alias(f"{prefix}_{c}") for c in names]

    def possible(p: str, q: str) -> Column:
        unlike = functools.reduce(Column.__add__, [F.bit_count(F.col(f"{p}_{c}").bitwiseXOR(F.col(f"{q}_{c}"))) for c in names])
        return _close_lengths(F.col(p), F.col(q), similarity) & (unlike <= int(MOST_BITS * 64 * len(names)))

    def compared(pairs: DataFrame) -> DataFrame:
        x = texts.select(F.col("id").alias("p"), F.col("key").alias("a"), F.col("marks").alias("x"))
        y = texts.select(F.col("id").alias("q"), F.col("key").alias("b"), F.col("marks").alias("y"))
        return pairs.distinct().join(x, "p").join(y, "q").where(_similar(F.col("x"), F.col("y"), similarity)).select("p", "q", "a", "b")

    others = shared.where("id != first").join(few.select("id", *named("id")), "id")
    others = materialize(others.join(few.select(F.col("id").alias("first"), *named("first")), "first"), "line-blocks")
    by_first = materialize(compared(others.where(possible("first", "id")).select(F.col("first").alias("p"), F.col("id").alias("q"))), "lines-by-first")
    like = by_first.select(F.col("p").alias("first"), F.col("q").alias("id")).distinct()
    odd = others.join(like, ["first", "id"], "left_anti").select("block", F.col("id").alias("odd"), *[F.col(f"id_{c}").alias(f"odd_{c}") for c in names])
    meet = (F.col("o.block") == F.col("s.block")) & (F.col("odd") != F.col("id")) & possible("odd", "id")
    rest = odd.alias("o").join(others.alias("s"), meet).select(F.least("odd", "id").alias("p"), F.greatest("odd", "id").alias("q"))
    return by_first.select("a", "b").unionByName(compared(rest).select("a", "b"))


def repeated_lines(
    docs: DataFrame, min_words: int = 5, min_letters: int = 10, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, body, line, keep`` for every line that repeats elsewhere, in this text or another.

    ``body`` is a hash of the whole text, ``line`` the line's number from 0.  Lines are
    equal if they are after normalising, and near if the edits between them, counted in
    words, are at most ``1 - similarity`` of the longer one.  Near lines are looked for among those
    that share two of their longest words and have close SimHashes, which finds 98% of the pairs
    of similarity 0.8 and more of those above.  Of each connected group, the first line by document id, text hash and number has ``keep``.
    Lines of fewer than ``min_words`` words are only compared for being equal, and never
    count as repeated if they also have fewer than ``min_letters`` letters and digits.
    Languages without blanks have long lines of one word.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    whole = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    split = whole.select("id", F.xxhash64("text").alias("body"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
    # Tested on the line as it is, so that only lines which pass are normalised, and once.
    enough = rf"^[^\p{{L}}\p{{N}}]*+(?:(?:[\p{{L}}\p{{N}}][^\p{{L}}\p{{N}}]*+){{{min_letters}}}|(?:[\p{{L}}\p{{N}}]++[^\p{{L}}\p{{N}}]++){{{min_words - 1}}}[\p{{L}}\p{{N}}])"
    lines = split.where(F.col("content").rlike(enough))
    lines = lines.select("id", "body", "line", _normal(F.col("content")).alias("normal"))
    words = F.split("normal", " ")
    keyed = lines.select("id", "body", "line", F.unhex(F.md5("normal")).alias("key"), words.alias("words"))
    n = F.size("words")
    long = [F.when(n >= min_words, c) for c in (F.least(n, F.lit(MOST_WORDS)), _longest_words(F.col("words")))]
    places = materialize(keyed.select("id", "body", "line", "key", long[0].alias("size"), long[1].alias("longest")), "line-places")

    # The first place of each line is also where its text is fetched from if it has to be compared.
    about = [F.count("*").alias("n"), F.min(F.struct("id", "body", "line")).alias("first"), F.min("size").alias("size"), F.min("longest").alias("longest")]
    line_id = F.shiftleft(F.monotonically_increasing_id(), WORD_BITS).bitwiseOR(F.coalesce("size", F.lit(0)).cast("long"))
    distinct = materialize(places.groupBy("key").agg(*about).withColumn("line_id", line_id), "distinct-lines")
    shared = materialize(_shared_blocks(distinct.where("size is not null").select(F.col("line_id").alias("id"), "longest"), similarity), "shared-blocks")
    met = materialize(shared.select(F.col("id").alias("line_id")).distinct(), "met-lines")
    found = _marked(distinct.select("key", "line_id", "first"), met, F.col("line_id")).where("__wanted").join(met, "line_id")
    found = materialize(found.select("key", F.col("line_id").alias("id"), F.col("first.id").alias("at"), "first.body", "first.line"), "lines-to-compare")
    near = _marked(split, found.select("at", "body", "line"), F.col("id"), F.col("body"), F.col("line")).where("__wanted")
    # As the key is never NULL, Spark does not work it out for all lines to see whether it is.
    key = F.coalesce(F.unhex(F.md5("normal")), F.lit(b""))
    near = near.select(_normal(F.col("content")).alias("normal")).select(key.alias("key"), "normal")
    fetched = near.groupBy("key").agg(F.any_value("normal").alias("normal")).join(found.select("key", "id"), "key")
    fetched = materialize(fetched, "fetched-lines")
    texts = fetched.select("key", "id", _word_marks(F.col("normal")).alias("marks")).join(_fingerprints(fetched), "id")
    texts = materialize(texts, "compared-lines")
    groups = connected_groups(_similar_lines(shared, texts, similarity)).withColumnRenamed("node", "key")

    repeated = _marked(distinct.select("key", "n", "first"), groups.select("key"), F.col("key")).where("n > 1 or __wanted")
    rooted = repeated.join(groups, "key", "left").where("n > 1 or root is not null").withColumn("root", F.coalesce("root", "key"))
    rooted = materialize(rooted.select("key", "root", "first"), "line-groups")
    kept = rooted.groupBy("root").agg(F.min("first").alias("kept"))
    kept = materialize(rooted.select("key", "root").join(kept, "root").select("key", "kept"), "kept-lines")
    same = F.struct("id", "body", "line").eqNullSafe(F.col("kept"))
    places = _marked(places.select("id", "body", "line", "key"), kept.select("key"), F.col("key")).where("__wanted")
    return places.join(kept, "key").select("id", "body", "line", same.alias("keep"))


def drop_repeated_lines(
    docs: DataFrame, min_words: int = 5, min_letters: int = 10, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``lines_removed``; of each group of repeated lines (see ``repeated_lines``) one occurrence stays.

    Texts without such lines stay as they are, NULL and empty ones included.
    Documents repeated with id and text lose the same lines.
    ``docs`` is read several times and has to give the same rows each time.
    """
    found = repeated_lines(docs, min_words, min_letters, similarity, id_col, text_col)
    gone = found.where("not keep").groupBy("id", "body").agg(F.collect_set("line").alias("__gone"))
    gone = materialize(gone.select(F.col("id").alias("__id"), F.col("body").alias("__body"), "__gone"), "lines-to-drop")
    body = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    # Texts that lose nothing stay where they are; only the others are shuffled.
    marked = _marked(docs, gone.select("__id", "__body"), F.col(id_col), body)
    joined = marked.where("__wanted").join(gone, F.col(id_col).eqNullSafe(F.col("__id")) & (body == F.col("__body")), "left")
    joined = joined.withColumn("__lines", F.when(F.col("__gone").isNotNull(), F.split(F.col(text_col), "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__gone"))
    text = F.when(F.col("__gone").isNull(), F.col(text_col)).otherwise(F.array_join(F.transform(left, lambda i: F.col("__lines")[i]), "\n"))
    kept = [text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    changed = joined.select(*kept, F.coalesce(F.size("__gone"), F.lit(0)).alias("lines_removed"))
    return changed.unionByName(marked.where("not __wanted").select(*[F.col(f"`{c}`") for c in docs.columns], F.lit(0).alias("lines_removed")))
