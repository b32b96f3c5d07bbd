"""Removal of repeated and nearly repeated lines, with Spark's own functions only.

Two lines are near copies when deleting at most one word from each makes them equal. Every
line that may have a near copy emits a hashed key for itself and for each of its one-word
deletions; lines that share a key are near copies, and a bucket's earliest line tells each
other member that it came before, so no pairs are formed within a bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.tables import kept, parted

SPACES = r"[\x20\x09-\x0D]+"
EDGE_WORDS = 4
# From this length on, the moved words between two edits are at least EDGE_WORDS.
INNER_WORDS = 3 * EDGE_WORDS - 1
_CHUNK = 64


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total.bitwiseXOR(x))


def deletion_keys(words: Column) -> Column:
    """Hashed keys of a word sequence and of all its one-word deletions.

    A key is the exclusive or of hashes of (word, position). Deleting word i moves all later
    words one place down, so its key needs the running total up to i of what a word contributes
    in either place. Totals are kept per chunk of words, which makes the work linear for lines
    of usual length and mild for very long ones.
    """
    here = F.transform(words, lambda w, i: F.xxhash64(w, i))
    moved = F.transform(words, lambda w, i: F.xxhash64(w, i - 1))

    def keys(h: Column, m: Column, change: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(h) - 1) / _CHUNK).cast("int")),
                             lambda c: _xor(F.slice(change, c * _CHUNK + 1, F.lit(_CHUNK))))

        def deleted(all_moved: Column, before: Column) -> Column:
            def key(x: Column, i: Column) -> Column:
                chunk = F.floor(i / _CHUNK).cast("int")
                upto = _xor(F.slice(change, chunk * _CHUNK + 1, i - chunk * _CHUNK))
                return all_moved.bitwiseXOR(x).bitwiseXOR(before[chunk]).bitwiseXOR(upto)
            return F.transform(m, key)

        return _bind(chunks, lambda c: _bind(
            F.transform(c, lambda _, k: _xor(F.slice(c, F.lit(1), k))),
            lambda before: _bind(_xor(m), lambda all_moved: F.array_distinct(
                F.concat(F.array(_xor(h)), deleted(all_moved, before))))))

    return _bind(here, lambda h: _bind(moved, lambda m: _bind(
        F.zip_with(h, m, lambda x, y: x.bitwiseXOR(y)), lambda change: keys(h, m, change))))


def near_equal(one: Column, two: Column) -> Column:
    """Whether deleting at most one word from each of two word arrays makes them equal."""
    def same(x: Column, y: Column) -> Column:
        differ = F.array_position(F.zip_with(x, y, lambda a, b: ~a.eqNullSafe(b)), True)
        return F.when(differ == 0, F.greatest(F.size(x), F.size(y))).otherwise(differ - 1).cast("int")

    head = same(one, two)
    tail = F.least(same(F.reverse(one), F.reverse(two)), F.size(one) - head, F.size(two) - head)

    def middle(words: Column) -> Column:
        return F.slice(words, head + 1, F.size(words) - head - tail)

    def without(words: Column, first: int) -> Column:
        return F.slice(words, F.lit(first), F.greatest(F.size(words) - 1, F.lit(0)))

    return _bind(F.struct(middle(one).alias("a"), middle(two).alias("b")), lambda m: (
        ((F.size(m.a) <= 1) & (F.size(m.b) <= 1))
        | (without(m.a, 1) == without(m.b, 1)) | (without(m.a, 2) == without(m.b, 1))
        | (without(m.a, 1) == without(m.b, 2))))


def _normal(line: Column) -> Column:
    """A line (without line feeds) in lower case, its words parted by one space. Plain searches find
    the few lines with other white space in less time than a pattern."""
    line = F.lower(line)
    uneven = reduce(or_, [F.contains(line, F.lit(space)) for space in ("  ", "\t", "\x0b", "\f", "\r")])
    return F.trim(F.when(uneven, F.regexp_replace(line, SPACES, " ")).otherwise(line))


def _split_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, line_no, line) of every line as written, blank ones included."""
    return documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def _normal_lines(lines: DataFrame) -> DataFrame:
    """The lines that are not blank, normalised. Blank ones are told by their raw text: a filter on the
    normal form would have Spark work that out twice for every line."""
    return lines.where(F.ltrim("line", F.lit(" \t\n\x0b\f\r")) != "").withColumn("line", _normal(F.col("line")))


def _edges(line: Column, n_words: Column) -> Column:
    """Hashes of a line's first and of its last words, then, if it has ``INNER_WORDS`` or more, of
    the words that begin with its fourth and with its fifth.

    Of two near copies of one length that share neither end, one has a word more among the first
    and the other among the last. What lies between is moved by one word, so the words from the
    fifth on in one are those from the fourth on in the other.
    """
    ends = F.array(*[F.xxhash64(F.lit(words), F.substring_index(line, " ", words)) for words in (EDGE_WORDS, -EDGE_WORDS)])
    inner = F.array(*[F.xxhash64(F.lit(0), F.substring_index(F.substring_index(line, " ", upto), " ", -EDGE_WORDS))
                      for upto in (2 * EDGE_WORDS - 1, 2 * EDGE_WORDS)])
    return F.when(n_words >= INNER_WORDS, F.concat(ends, inner)).otherwise(ends)


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Keys of more than one row. Counting them alone spares the other columns of unique rows a shuffle."""
    return kept(rows.groupBy(key).agg(F.count("*").alias("rows")).where("rows > 1").select(key), f"shared-{key}")


def repeated_lines(documents: DataFrame, min_words: int = 5) -> DataFrame:
    """(doc_id, line_no) of every line that an earlier line equals or nearly equals.

    Lines come in the order of ``doc_id`` and of their place in the text (from 0). Letter case and
    the amount of white space make no difference; blank lines never repeat. Lines of fewer than
    ``min_words`` words repeat only when equal, as one word is much of them.
    """
    each = _split_lines(documents)
    n_words = F.length("line") - F.length(F.replace("line", F.lit(" "))) + 1
    lines = kept(_normal_lines(each).withColumn("n_words", n_words).select(
        "doc_id", "line_no", F.xxhash64("line").alias("key"), F.hash("line").alias("check"), "n_words",
        F.when(F.col("n_words") >= min_words, _edges(F.col("line"), F.col("n_words"))).alias("edges")), "lines")
    place = F.struct("doc_id", "line_no")
    maybe, single = parted(lines, ["key"], _shared(lines, "key"))
    first = kept(maybe.groupBy("key", "check").agg(
        F.min(F.struct("doc_id", "line_no", "n_words", "edges")).alias("first"), F.count("*").alias("copies")), "first-lines")
    repeated = first.where("copies > 1").select("key", "check", F.struct("first.doc_id", "first.line_no").alias("first"))
    copies = maybe.join(repeated, ["key", "check"]).where(place > F.col("first")).select("doc_id", "line_no")

    # Near copies of INNER_WORDS or more share their first, their last or their moved inner words, so
    # a line that shares none of them with a line of about its length has no near copy.
    long = first.select("first.*").union(single.select("doc_id", "line_no", "n_words", "edges")).where(
        F.col("n_words") >= min_words)
    # First and last words go with both lengths that near copies may share, inner words with their own.
    edges = long.select("doc_id", "line_no", F.explode(F.concat(
        F.transform("edges", lambda edge: F.xxhash64(edge, "n_words")),
        F.transform(F.slice("edges", 1, 2), lambda edge: F.xxhash64(edge, F.col("n_words") + 1)))).alias("edge"))
    shared = _shared(edges, "edge")
    likely = kept(parted(edges, ["edge"], shared)[0].join(shared, "edge", "left_semi").select("doc_id", "line_no").union(
        long.where(F.col("n_words") < INNER_WORDS).select("doc_id", "line_no")).distinct(), "likely")
    # Only the likely lines are normalised again.
    near = kept(parted(each, ["doc_id", "line_no"], likely)[0].join(likely, ["doc_id", "line_no"], "left_semi").select(
        "doc_id", "line_no", F.split(_normal(F.col("line")), " ").alias("words")), "likely-lines")
    variants = kept(near.select("doc_id", "line_no", F.explode(deletion_keys(F.col("words"))).alias("variant")),
                    "line-variants")
    buckets = kept(parted(variants, ["variant"], _shared(variants, "variant"))[0].groupBy("variant").agg(
        F.min(place).alias("earlier"), F.max(place).alias("last"), F.count("*").alias("lines")).where("lines > 1"), "buckets")
    # Of two lines with one key, the later is known at once; only larger buckets are joined to their lines.
    large = buckets.where("lines > 2").select("variant", "earlier")
    members = parted(variants, ["variant"], large.select("variant"))[0].join(large, "variant").where(place > F.col("earlier"))
    found = kept(members.select("doc_id", "line_no", "earlier").union(
        buckets.where("lines = 2").select("last.doc_id", "last.line_no", "earlier")).groupBy("doc_id", "line_no").agg(
            F.min("earlier").alias("earlier")), "near-copies")
    named = found.select("doc_id", "line_no").union(found.select("earlier.doc_id", "earlier.line_no"))
    texts = parted(near, ["doc_id", "line_no"], named)[0]
    partner = texts.select(place.alias("earlier"), F.col("words").alias("earlier_words"))
    verified = found.join(texts, ["doc_id", "line_no"]).join(partner, "earlier").where(
        near_equal(F.col("words"), F.col("earlier_words"))).select("doc_id", "line_no")
    return copies.union(verified)


def without_repeated_lines(documents: DataFrame, min_words: int = 5) -> DataFrame:
    """The documents with each repeated or nearly repeated line removed but for its earliest place.

    Takes unique ``doc_id`` and ``text``; all other columns pass unchanged. Adds ``n_lines`` and
    ``n_removed`` (in place of such columns, if there are any). Every document stays, one whose
    lines all came before with an empty text. A null text stays null and has no lines.
    """
    gone = kept(repeated_lines(documents, min_words).groupBy("doc_id").agg(
        F.sort_array(F.collect_list("line_no")).alias("_gone")), "repeated-lines")
    documents = documents.select(*[c for c in documents.columns if c not in ("n_lines", "n_removed")])
    cut, whole = parted(documents, ["doc_id"], gone.select("doc_id"))
    joined = cut.join(gone, "doc_id", "left").unionByName(whole.withColumn("_gone", F.lit(None).cast("array<int>")))
    removed = F.coalesce("_gone", F.array().cast("array<int>"))

    def rest(lines: Column, cuts: Column) -> Column:
        """The runs of lines between cuts, joined."""
        runs = F.transform(cuts, lambda cut, i: F.slice(
            lines, F.when(i == 0, 1).otherwise(F.get(cuts, i - 1) + 2),
            cut - F.when(i == 0, 0).otherwise(F.get(cuts, i - 1) + 1)))
        return F.array_join(F.flatten(runs), "\n")

    lines = F.split("text", "\n")
    text = F.when(F.size(removed) == 0, F.col("text")).otherwise(
        _bind(lines, lambda x: _bind(F.concat(removed, F.array(F.size(x))), lambda cuts: rest(x, cuts))))
    return joined.select(*[text.alias("text") if c == "text" else c for c in documents.columns],
                         F.when(F.col("text").isNull(), 0).otherwise(F.regexp_count("text", F.lit("\n")) + 1).cast("long").alias("n_lines"),
                         F.size(removed).cast("long").alias("n_removed"))
