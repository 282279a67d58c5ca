"""Repeated runs of lines, found by prefix doubling over the sequences of line ids.

Every block of 1, 2, 4, ... lines gets a name made from the names of its two
halves, so equal blocks have equal names wherever they stand.  Two overlapping
blocks name a window of any length.  Places with the same name of a window are an
interval of the corpus' suffix array with that window as common prefix; grouping
by name finds these intervals without having to order them.

A run of lines counts from some number of characters.  From every line the
shortest window of lines with so many characters is taken, once down the text
and once up.  Where such a window ends depends on its own lines only, so equal
passages have equal windows, and every line of a run that counts lies in a
window within the run: a run is a later copy exactly where its windows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.session import prepare, shared_dir

MIN_CHARS = 40
#: A name with more than this part of all windows is joined without a shuffle.
HOT = 1000
#: Where a window starts or, if it was taken up the text, ends. `version` tells apart different texts under one doc_id.
PLACE = ["doc_id", "version", "line"]


def _version(text: str = "text") -> Column:
    return F.xxhash64(text)


def _windows(text: Column, min_chars: int) -> Column:
    """The shortest window of at least `min_chars` characters from each line that isn't empty; the last lines may have none."""
    pattern = rf"(?<![^\n])(?=((?:\n*+[^\n]){{{min_chars}}}[^\n]*+))[^\n]++"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(1))


def _once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are worked out once per row; plain ones are copied into every expression that uses them, loops included."""
    return rows.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def _block_names(texts: DataFrame, longest: int) -> DataFrame:
    """Add `names`: for blocks of 1, 2, 4, ... lines that aren't empty, up to `longest`, the names of all blocks in order.

    A name is two hashes, a and b, so 128 bits tell blocks apart; empty lines
    within a block count, those behind it (gap) don't yet.
    """
    def line_name(with_gap: Column) -> Column:
        line = F.rtrim(with_gap, F.lit("\n"))
        return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"), (F.length(with_gap) - F.length(line)).alias("gap"))

    def block_name(x: Column, y: Column) -> Column:
        return F.struct(F.xxhash64(x["a"], x["gap"], y["a"]).alias("a"), F.xxhash64(x["b"], x["gap"], y["b"]).alias("b"), y["gap"].alias("gap"))

    named = _once(texts, level0=F.transform(F.regexp_extract_all("text", F.lit("[^\n]++\n*"), F.lit(0)), line_name))
    size, levels = 1, ["level0"]
    while 2 * size <= longest:
        blocks, n = levels[-1], F.greatest(F.size(levels[-1]) - size, F.lit(0))
        levels.append(f"level{len(levels)}")
        named = _once(named, **{levels[-1]: F.zip_with(F.slice(blocks, F.lit(1), n), F.slice(blocks, F.lit(size + 1), n), block_name)})
        size *= 2
    return _once(named, names=F.array(*levels)).drop(*levels)


def _later(windows: DataFrame) -> DataFrame:
    """The windows that have an earlier copy.

    Names that hold a larger share of the windows than one in HOT, so at most
    HOT of them, are sent to the windows; all others meet them by name.
    """
    same, place = ["up", "id", "id2"], F.struct(*PLACE)
    shared = windows.groupBy(*same).agg(F.min(place).alias("name"), F.count("*").alias("n")).where("n > 1")
    limit = windows.count() / HOT
    hot = F.broadcast(shared.where(F.col("n") > limit))
    found = windows.join(hot, same).unionByName(windows.join(hot.select(*same), same, "left_anti").join(shared.where(F.col("n") <= limit), same))
    return found.where(~F.col("name").eqNullSafe(place))


def repeated_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Runs of lines of `docs` (doc_id, text) that are later copies.

    A line is part of one if it lies within consecutive lines, one or more, of
    at least `min_chars` characters together (1 or more), that also start at an
    earlier place; places are ordered by doc_id (null first), text hash and
    line.  Returns doc_id, version (hash of the text), and runs: [first line,
    last line], where only lines that aren't empty are counted.  Texts that are
    null have no lines.  Rows alike in doc_id and text are one document.
    """
    shared_dir(prepare(docs.sparkSession))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", _version().alias("version"), "text")
    sizes = lambda text: F.transform(_windows(text, min_chars), lambda window: F.size(F.split(window, "\n+")))
    named = _once(_block_names(texts, min_chars), down=sizes(F.col("text")), back=sizes(F.reverse("text"))).select(
        "doc_id", "version", "names", F.size(F.get("names", F.lit(0))).alias("n"), "down", "back")

    def windows_of(column: str, up: bool) -> Column:
        """The windows from each line, with the first and last of the longest blocks that fit in."""
        def window(lines: Column, i: Column) -> Column:
            line = F.col("n") - 1 - i if up else i
            start = line - lines + 1 if up else line
            level = F.length(F.bin(lines)) - 1
            blocks = F.get("names", level)
            return F.struct(line.alias("line"), lines.alias("lines"), F.lit(up).alias("up"), F.get(blocks, start).alias("x"),
                            F.get(blocks, start + lines - F.pow(F.lit(2), level).cast("int")).alias("y"))
        return F.transform(column, window)

    # A window of one line is the same either way.
    both = F.concat(windows_of("down", False), F.filter(windows_of("back", True), lambda w: w["lines"] > 1))
    windows = named.select("doc_id", "version", F.inline(both)).select(
        *PLACE, "up", "lines", F.xxhash64("lines", "x.a", "y.a").alias("id"), F.xxhash64("lines", "x.b", "y.b").alias("id2"))
    first = F.when(F.col("up"), F.col("line") - F.col("lines") + 1).otherwise(F.col("line"))
    later = _later(windows.checkpoint()).select("doc_id", "version", first.alias("first"), (first + F.col("lines") - 1).alias("last"))
    in_order = Window.partitionBy("doc_id", "version").orderBy("first", "last")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = later.withColumn("new", F.when(F.col("first") <= before + 1, 0).otherwise(1))
    runs = apart.withColumn("run", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "doc_id", "version", "run").agg(F.struct(F.min("first").alias("first"), F.max("last").alias("last")).alias("lines"))
    return runs.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list("lines")).alias("runs"))


def delete_repeated_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Delete all later copies that `repeated_runs` finds from the texts of `docs`.

    Returns every row and column, with the lines left in `text`, and the deleted
    runs in `deleted_runs` (null if there are none), which replaces a column of
    that name: [first line, last line], all lines counted.  Empty lines go with
    the line before them, at the start of a text with the first one that isn't
    empty.  A text of later copies only becomes empty.
    """
    runs = repeated_runs(docs.select("doc_id", "text"), min_chars).select(
        F.col("doc_id").alias("run_doc"), F.col("version").alias("run_version"), "runs")
    whole = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("key"), _version().alias("key_version"))
    joined = whole.join(runs, F.col("key").eqNullSafe(F.col("run_doc")) & (F.col("key_version") == F.col("run_version")), "left")
    # Null, from here on, where nothing is deleted.
    cut = _once(joined, lines=F.split(F.when(F.col("runs").isNotNull(), F.col("doc.text")), "\n"))
    # Where each line that isn't empty begins, with the empty ones that go with it, and the end.
    filled = F.filter(F.transform("lines", lambda line, i: F.when(line != "", i)), lambda i: i.isNotNull())
    cut = _once(cut, filled=filled)
    cut = _once(cut, cuts=F.concat(F.array(F.lit(0)), F.slice("filled", 2, F.size("filled")), F.array(F.size("lines"))))
    cut = _once(cut, deleted=F.transform("runs", lambda r: F.struct(
        F.get("cuts", r["first"]).alias("first"), (F.get("cuts", r["last"] + 1) - 1).alias("last"))))
    # What stays are the lines between the runs.
    ends = F.concat(F.array(F.lit(0)), F.transform("deleted", lambda r: r["last"] + 1))
    cut = _once(cut, ends=ends, starts=F.concat(F.transform("deleted", lambda r: r["first"]), F.array(F.size("lines"))))
    between = F.flatten(F.zip_with("ends", "starts", lambda end, start: F.slice("lines", end + 1, start - end)))
    cut = _once(cut, left=F.coalesce(F.array_join(between, "\n"), "doc.text"))
    rest = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("text", "deleted_runs")]
    return cut.select(*rest, F.col("left").alias("text"), F.col("deleted").alias("deleted_runs"))
