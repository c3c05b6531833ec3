"""Deleting runs of lines that stood earlier in the corpus, with built-in functions only.

1. Winnowing (Schleimer et al., 2003): of every window of lines, the line with the least hash is a
   fingerprint. A window is a shortest run that is always worth deleting, so two copies of any
   such run are sure to select the same line.
2. Positions are joined on their fingerprint. Most have no match and go no further.
3. Each match is extended both ways, and positions stay together as long as their lines agree. All
   positions of a fingerprint are extended at once, by grouping on the extended run, so a line that
   a million documents share costs a million rows and no pairs.
4. Every copy of a run but the first is deleted. A long run needs no long extension, because the
   extensions of its fingerprints overlap and cover it.

Runs shorter than a window, as most boilerplate is, need not hold a fingerprint. So all of them are
listed, and their copies are counted exactly.

Only 64-bit hashes take part in the search. The texts are shuffled once, to receive their cuts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curblake.llm.documents import bind_once, document_key, join_by_key, text_or_empty
from curblake.operators.skew import salted_left_join
from curblake.sources.scratch import materialize, temporary_scratch

MIN_LINES = 3
MIN_CHARS = 200
DISTINCTIVE_CHARS = 20
FREQUENT_COPIES = 5

_TRIM_CHARS = " \t\r\x0b\x0c"


def deduplicate_line_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    count_as: str | None = None,
    telling_chars: int = DISTINCTIVE_CHARS,
    frequent_copies: int = FREQUENT_COPIES,
) -> DataFrame:
    """Delete every later copy of a line or a run of lines, unless it may be a coincidence.

    Runs of ``min_lines`` lines or ``min_chars`` characters are found by winnowing and always go.
    A shorter one, down to a single line, goes if it has ``telling_chars`` characters or stands in
    ``frequent_copies`` places. What is both tiny and rare, such as "Yes." in two texts, stays.

    Returns all rows and columns, and the number of deleted lines as ``count_as`` if that is given.
    Earlier means a smaller ``doc_id``, or further up in the same document, so the first copy of a
    line always stays. Lines compare without the white space around them. Blank lines are skipped,
    and are deleted only inside a run.

    A text without repeats, also a null or empty one, comes back unchanged. Rows without an id come
    last. Rows equal in id and text are one document and get the same result; other rows that share
    an id are ordered by a hash of their text.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("A run needs at least one line and one character.")
    if min_lines == 1:
        # This deletes the same lines, and runs of two also take the blank lines between them.
        min_lines, min_chars = 2, 1
    with temporary_scratch(docs.sparkSession) as scratch:
        hashed = docs.select(document_key().alias("key"), _hash_lines().alias("lines"))
        hashed = scratch.materialize(hashed)
        positions = scratch.materialize(_winnow(hashed, min_lines, min_chars))
        long = _extend_matches(
            _filter_repeated_fingerprints(positions), min_lines, min_chars
        )
        short = _enumerate_short_runs(hashed, min_lines, min_chars, telling_chars)
        runs = scratch.materialize(long.unionByName(short))
        cuts = materialize(_find_duplicate_lines(runs, frequent_copies))
    return _apply_deletions(docs, cuts, count_as)


def _hash_lines() -> Column:
    """The ``number`` from 1, ``hash`` and length in ``chars`` of each line that is not blank."""
    lines = F.transform(
        F.split(text_or_empty(), "\n"), lambda line: F.btrim(line, F.lit(_TRIM_CHARS))
    )
    described = F.transform(
        lines,
        lambda line, index: F.struct(
            (index + 1).alias("number"),
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
        ),
    )
    return F.filter(described, lambda line: line.chars > 0)


def _count_chars(run: Column) -> Column:
    return F.aggregate(run, F.lit(0), lambda total, line: total + line.chars)


def _meets_size_threshold(run: Column, min_lines: int, min_chars: int) -> Column:
    return (F.size(run) >= min_lines) | (_count_chars(run) >= min_chars)


def _summarise_run(run: Column, tiny: Column) -> Column:
    return F.struct(
        F.xxhash64(run.hash).alias("run"),
        F.array_min(run.number).alias("first"),
        F.array_max(run.number).alias("last"),
        tiny.alias("tiny"),
    )


def _winnow(hashed: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Per selected line, its ``fingerprint``, the lines ``around`` it and its place ``at``."""

    def least_of_window(start: Column) -> Column:
        """The place of the least hash, the rightmost of equals; null if no window starts here."""
        runs = F.array(
            *(F.slice("lines", start, size) for size in range(1, min_lines + 1))
        )
        window = F.get(
            F.filter(
                runs, lambda run: _meets_size_threshold(run, min_lines, min_chars)
            ),
            0,
        )
        ranked = F.transform(
            window, lambda line, i: F.struct(line.hash, (-i).alias("back"))
        )
        return start - F.array_min(ranked).back

    minima = F.transform("lines", lambda _, index: least_of_window(index + 1))

    def position(place: Column) -> Column:
        before = F.least(place - 1, F.lit(min_lines - 1))
        return F.struct(
            F.element_at("lines", place).hash.alias("fingerprint"),
            F.slice("lines", place - before, before + min_lines).alias("around"),
            (before + 1).alias("at"),
        )

    selected = F.array_distinct(F.array_compact(minima))
    return hashed.select("key", F.inline(F.transform(selected, position)))


def _filter_repeated_fingerprints(positions: DataFrame) -> DataFrame:
    """The positions whose fingerprint was selected somewhere else too."""
    shared = positions.groupBy("fingerprint").count().filter(F.col("count") > 1)
    return salted_left_join(positions, shared, "fingerprint", "key").filter(
        F.col("count").isNotNull()
    )


def _extend_matches(matches: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Each way to grow a match, left and right, into a short run that is worth deleting."""
    at = F.col("at")
    extensions = F.array(
        *(
            F.when(
                (at > left) & (at + right <= F.size("around")),
                F.slice("around", at - left, left + 1 + right),
            )
            for left in range(min_lines)
            for right in range(min_lines - left)
        )
    )
    runs = F.transform(
        F.filter(
            extensions, lambda run: _meets_size_threshold(run, min_lines, min_chars)
        ),
        lambda run: _summarise_run(run, F.lit(False)),
    )
    return matches.select("key", F.inline(runs))


def _enumerate_short_runs(
    hashed: DataFrame, min_lines: int, min_chars: int, telling_chars: int
) -> DataFrame:
    """Every run that is shorter than a window of the winnowing."""

    def of_size(size: int) -> Column:
        runs = F.transform("lines", lambda _, index: F.slice("lines", index + 1, size))
        return F.filter(
            runs, lambda run: (F.size(run) == size) & (_count_chars(run) < min_chars)
        )

    runs = F.transform(
        F.concat(*map(of_size, range(1, min_lines))),
        lambda run: _summarise_run(run, _count_chars(run) < telling_chars),
    )
    return hashed.select("key", F.inline(runs))


def _find_duplicate_lines(runs: DataFrame, frequent_copies: int) -> DataFrame:
    """Per document, the numbers of the lines in runs that began earlier, unless tiny and rare."""
    place = F.struct("key", "first")
    tiny = F.col("tiny")
    counted = runs.groupBy("run", "tiny").agg(
        F.min(place).alias("origin"),
        F.count("*").alias("rows"),
        F.count_distinct(F.when(tiny, place)).alias("places"),
    )
    repeated = F.when(tiny, F.col("places") >= frequent_copies).otherwise(
        F.col("rows") > 1
    )
    origins = counted.filter(repeated).select("run", "origin")
    later = salted_left_join(runs, origins, "run", "key").filter(
        place > F.col("origin")
    )
    numbers = F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))
    return later.groupBy("key").agg(numbers.alias("cut"))


def _apply_deletions(
    docs: DataFrame, cuts: DataFrame, count_as: str | None
) -> DataFrame:
    def without_cut(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(1), F.size(lines)), "cut")
        return F.array_join(
            F.transform(kept, lambda number: F.element_at(lines, number)), "\n"
        )

    row = F.col("row")
    untouched = F.col("cut").isNull()
    text = F.when(untouched, row.text).otherwise(
        bind_once(F.split(row.text, "\n"), without_cut)
    )
    edited = row.withField("text", text)
    if count_as:
        deleted = F.when(untouched, 0).otherwise(F.size("cut"))
        edited = edited.withField(count_as, deleted.cast("long"))
    joined = join_by_key(docs, document_key(), cuts, "left")
    return joined.select(edited.alias("row")).select("row.*")
