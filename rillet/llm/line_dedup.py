"""Remove repeated lines, also nearly equal ones, from a corpus; DataFrame functions only.

Lines that differ in few words have runs of words in common.  Every line is filed
under some of its runs of four words, those with the smallest hashes, so similar
lines tend to choose the same ones.  Lines under a common run are compared by their
edit distance in words.  Of each group of connected lines the first one stays.

Unlike short fingerprints, runs of words hardly ever meet by chance, however large
the corpus is.  Those that do are mostly told apart before texts are compared: each line
under a common run gets 512 bits that say which words it holds an odd number of times,
and one edit changes two of them at most.

Lines that are equal after normalising are one line from the start, however short
they are; only the search for nearly equal ones leaves out the short.  Lines under a
crowded run are first compared with a few of them, some of which are the shortest and
hold little but the common passage.  Only those that are still in different groups are
then compared in pairs, so thousands of variants of one line don't make millions of pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import connected_groups, possible_rows, stored

#: Lines are filed under runs of this many words; those of ``LONG`` words and more, under longer runs.
RUN, LONG_RUN = 4, 6
LONG = 40
#: A line is filed under no more than this many runs.
RUNS = 10
#: How many times 64 bits say which words a line has an odd number of times.
ODD = 8
#: Lines with more distinct words than this are only compared for equality.
MAX_WORDS = (1 << 20) - 1
#: Lines under one run with no more than this many are compared in pairs at once.
PAIRED_LINES = 32
#: Lines of a larger crowd are first compared with this many short ones and as many chance ones.
CENTRES = 4
#: The pairs of a crowd are compared in this many parts.
PARTS = 16


def _lines(docs: DataFrame) -> DataFrame:
    """All lines but empty ones, in small letters with single spaces, and where they stand."""
    text = F.col("_text")
    uneven = reduce(Column.__or__, [text.contains(gap) for gap in ("  ", " \n", "\n ", "\t", "\r", "\f", "\x0b")],
                    text.startswith(" ") | text.endswith(" "))
    even = F.regexp_replace(F.trim(F.regexp_replace(text, r"[^\S\n]+", " ")), " ?\n ?", "\n")
    lines = F.posexplode(F.split(F.lower(F.when(uneven, even).otherwise(text)), "\n"))
    return (docs.select("_id", "_doc", lines.alias("pos", "line")).filter("line <> ''")
            .withColumn("line_id", F.xxhash64("line")))


def _word_hashes() -> Column:
    return F.transform(F.split("line", " "), lambda word: F.xxhash64(word))


def _odd_words(parts: int) -> list[Column]:
    """Columns ``odd0``, ``odd1``, ... of 64 bits; each bit is the parity of how many words of the line have its place."""
    def flipped(part: int) -> Column:
        return F.aggregate("words", F.lit(0).cast("long"), lambda bits, word: F.when(
            F.shiftrightunsigned(word, 6).bitwiseAND(F.lit(parts - 1)) == part,
            bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(F.lit(63)).cast("int")))
        ).otherwise(bits))
    return [flipped(part).alias(f"odd{part}") for part in range(parts)]


def _chosen_runs(n: Column, size: int) -> Column:
    """The smallest hashes of all runs of ``size`` words."""
    hashes = F.transform(F.sequence(F.lit(0), F.greatest(n - size, F.lit(0))), lambda i: F.xxhash64(
        *[F.get("words", i + k) for k in range(size)]))
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, RUNS)


def _filed(lines: DataFrame, min_chars: int, min_similarity: float) -> DataFrame:
    """One row per line with its number of words ``n`` and the ``runs`` it is filed under.

    These are null for lines that can only have equal copies: those under ``min_chars``
    characters, with too few words for an edit, or with over ``MAX_WORDS`` distinct ones.
    """
    place = ["_id", "_doc", "pos", "line_id"]
    hashed = lines.select(*place, F.when(F.length("line") >= min_chars, _word_hashes()).alias("words"))
    n = F.size("words")
    usable = (_edits(n, min_similarity) > 0) & ((n <= MAX_WORDS) | (F.size(F.array_distinct("words")) <= MAX_WORDS))
    hashed = hashed.select(*place, F.when(usable, F.col("words")).alias("words"))
    none = F.array().cast("array<long>")
    # Lines that may be similar to some on either side of the limit are filed in both ways.
    runs = F.concat(F.when(n * min_similarity < LONG, _chosen_runs(n, RUN)).otherwise(none),
                    F.when(n >= LONG, _chosen_runs(n, LONG_RUN)).otherwise(none))
    # An edit may leave no run of a short line whole, so these are filed under all but one of their words, too.
    but_one = F.transform("words", lambda _, i: F.xxhash64(F.filter("words", lambda _, k: k != i)))
    short = F.when(n < 2 * RUN, F.concat(but_one, F.array(F.xxhash64("words")))).otherwise(none)
    known = F.col("words").isNotNull()
    return hashed.select(*place, F.when(known, n).alias("n"), F.when(known, F.concat(runs, short)).alias("runs"))


def _edits(n: Column, min_similarity: float) -> Column:
    """How many words may differ if the longer line has ``n``."""
    return F.floor(n * (1 - min_similarity) + 1e-9).cast("int")


def _may_be_similar(a: str, b: str, min_similarity: float) -> Column:
    """False only for lines that have more edits between them than allowed."""
    edits = _edits(F.greatest(f"{a}.n", f"{b}.n"), min_similarity)
    differing = reduce(Column.__add__, [
        F.bit_count(F.col(f"{a}.odd{i}").bitwiseXOR(F.col(f"{b}.odd{i}"))) for i in range(ODD)])
    return (F.abs(F.col(f"{a}.n") - F.col(f"{b}.n")) <= edits) & (differing <= 2 * edits)


def _one_letter_per_word() -> Column:
    """The line with every word replaced by one character, chosen by the word's hash."""
    code = F.transform(_word_hashes(), lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0x7FFF))), 4, "0"))
    return F.decode(F.unhex(F.array_join(code, "")), "UTF-16BE")


def _letters(wanted: DataFrame, docs: DataFrame, min_chars: int) -> DataFrame:
    """The lines with the given ids, each word as one letter, and their odd words: ``line_id, line, odd0, ...``."""
    found = possible_rows(_lines(docs).filter(F.length("line") >= min_chars), wanted, "line_id")
    once = found.select("line_id", _one_letter_per_word().alias("line")).distinct().join(wanted, "line_id", "left_semi")
    letters = F.transform(F.split("line", ""), lambda letter: F.xxhash64(letter))
    return once.withColumn("words", letters).select("line_id", "line", *_odd_words(ODD))


def _similar(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Those pairs ``x, y`` of line ids whose lines have few enough word edits between them."""
    both = (pairs.join(texts.select(F.col("line_id").alias("x"), F.col("line").alias("line_x")), "x")
            .join(texts.select(F.col("line_id").alias("y"), F.col("line").alias("line_y")), "y"))
    return both.filter(_few_edits("line_x", "line_y", min_similarity)).select("x", "y")


def _few_edits(a: str, b: str, min_similarity: float) -> Column:
    """Whether two lines, each word as one letter, have no more edits between them than allowed."""
    edits = _edits(F.greatest(F.length(a), F.length(b)), min_similarity)
    return (F.abs(F.length(a) - F.length(b)) <= edits) & (F.call_function("levenshtein", F.col(a), F.col(b), edits) >= 0)


def line_groups(docs: DataFrame, lines: DataFrame, min_chars: int, min_similarity: float) -> DataFrame:
    """Groups of connected lines: ``node`` (a line id) and ``component`` for every line that is like another."""
    filed = lines.filter("runs is not null").select("line_id", "n", F.explode("runs").alias("run"))
    shared = stored(filed.groupBy("run").agg(F.min("line_id").alias("first"), F.max("line_id").alias("last"))
                    .filter("first < last").select("run"), "line-runs")
    member = stored(possible_rows(filed, shared, "run").join(shared, "run", "left_semi").distinct(), "line-members")
    texts = stored(_letters(member.select("line_id").distinct(), docs, min_chars), "line-texts")
    # A common passage has many runs, mostly with the same shortest line; together they make one crowd.
    crowds = (member.groupBy("run").agg(F.count("*").alias("lines"), F.min(F.struct("n", "line_id")).alias("shortest"))
              .filter(F.col("lines") > PAIRED_LINES).select("run", F.col("shortest.line_id").alias("crowd")))
    crowded = stored(member.join(crowds, "run").select("crowd", "line_id", "n").distinct().join(texts, "line_id"), "line-crowds")

    paired = _near_pairs(member.join(crowds, "run", "left_anti").join(texts.drop("line"), "line_id"), min_similarity)
    tried = paired.unionAll(_to_centres(crowded, min_similarity)).distinct()
    links = stored(_similar(tried, texts, min_similarity), "line-links")
    groups = connected_groups(links)
    if crowded.isEmpty():
        return groups

    known = crowded.join(groups, F.col("line_id") == F.col("node"), "left").withColumn(
        "of", F.coalesce("component", "line_id")).drop("node", "component")
    mixed = known.groupBy("crowd").agg(F.min("of").alias("low"), F.max("of").alias("high")).filter("low < high")
    apart = stored(known.join(mixed.select("crowd"), "crowd", "left_semi"), "line-open")
    # Lines are compared inside the join, as far more pairs meet here than are alike. Every line
    # meets its crowd in one of several parts, so that no task has all pairs of a crowd.
    every = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    pair = [F.col(f"m.{key}") == F.col(f"f.{key}") for key in ("crowd", "part")]
    pair += [F.col("m.line_id") < F.col("f.line_id"), F.col("m.of") != F.col("f.of"),
             _may_be_similar("m", "f", min_similarity), _few_edits("m.line", "f.line", min_similarity)]
    found = stored(apart.withColumn("part", F.pmod("line_id", F.lit(PARTS)).cast("int")).alias("m")
                   .join(apart.withColumn("part", every).alias("f"), reduce(Column.__and__, pair))
                   .select(F.col("m.line_id").alias("x"), F.col("f.line_id").alias("y")).distinct(), "line-links")
    return groups if found.isEmpty() else connected_groups(links.unionAll(found))


def _to_centres(crowded: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs ``x < y`` of all lines with a few of their crowd, if they may be similar."""
    # Short lines are close to all that hold little but the passage, chance ones to variants of one line.
    line = F.struct("line_id", "n", *[f"odd{i}" for i in range(ODD)])
    centres = (crowded.groupBy("crowd", F.pmod("line_id", F.lit(CENTRES)))
               .agg(F.array(F.min_by(line, F.struct("n", "line_id")), F.min(line)).alias("two"))
               .select("crowd", F.explode(F.array_distinct("two")).alias("line")).select("crowd", "line.*"))
    return (crowded.alias("m").join(centres.alias("f"), F.col("m.crowd") == F.col("f.crowd"))
            .filter((F.col("m.line_id") != F.col("f.line_id")) & _may_be_similar("m", "f", min_similarity))
            .select(F.least("m.line_id", "f.line_id").alias("x"), F.greatest("m.line_id", "f.line_id").alias("y")))


def _near_pairs(member: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs ``x < y`` of lines under one run that may be similar."""
    return (member.alias("m").join(member.alias("f"), (F.col("m.run") == F.col("f.run"))
                                   & (F.col("m.line_id") < F.col("f.line_id")) & _may_be_similar("m", "f", min_similarity))
            .select(F.col("m.line_id").alias("x"), F.col("f.line_id").alias("y")))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 30,
                min_similarity: float = 0.8, removed_col: str | None = None) -> DataFrame:
    """Keep one occurrence of every group of equal or nearly equal lines; drop the others from the texts.

    Two lines are alike when one becomes the other by changing, adding or dropping
    at most a fifth of its words (``min_similarity``), and they are filed under a
    common run of words, which the fewer pairs miss the fewer words differ.  Groups are connected: the
    occurrence that stays is the one with the smallest document id, then position.
    Lines under ``min_chars`` characters have too few words to be nearly equal; of
    them, and of lines with over a million distinct words, only equal ones are
    copies.  Empty lines stay as they are.

    Returns the columns of ``docs`` with shorter texts; ``removed_col`` adds the
    positions of the dropped lines.  Documents stay even if all their lines go;
    their text is then empty.  A null text stays null, a null id counts as the
    smallest.  Rows with equal id and text are one document: they keep the same lines.
    """
    names = [c for c in docs.columns if c != removed_col]
    slim = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                       F.xxhash64(id_col, text_col).alias("_doc"))
    # Other columns travel in one struct, so their names can't meet the ones used here.
    rest = [F.col(c) for c in names if c not in (id_col, text_col)]
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                       F.xxhash64(id_col, text_col).alias("_doc"), F.struct(*rest).alias("_rest"))
    lines = stored(_filed(_lines(slim), min_chars, min_similarity), "lines")
    groups = line_groups(slim, lines, min_chars, min_similarity)
    placed = (lines.join(groups, F.col("line_id") == F.col("node"), "left")
              .select("_id", "_doc", "pos", F.coalesce("component", "line_id").alias("of")))
    here = F.struct("_id", "pos", "_doc")
    stays = placed.groupBy("of").agg(F.min(here).alias("stays"), F.count("*").alias("n")).filter("n > 1")
    gone = (placed.join(stays.select("of", "stays"), "of").filter(~here.eqNullSafe(F.col("stays")))
            .groupBy("_doc").agg(F.collect_set("pos").alias("_gone")))
    # The one-element array binds the split text to a name, so it is split once and not once per line.
    whole = F.array(F.struct(F.split("_text", "\n").alias("lines"), F.col("_gone").alias("gone")))
    thinned = F.transform(whole, lambda doc: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(doc["lines"]) - 1), doc["gone"]), lambda i: F.get(doc["lines"], i)), "\n"))
    text = F.when(F.col("_gone").isNull(), F.col("_text")).otherwise(thinned[0])
    joined = rows.join(gone, "_doc", "left")
    out = [text.alias(c) if c == text_col else F.col("_id").alias(c) if c == id_col else F.col("_rest")[c].alias(c)
           for c in names]
    if removed_col:
        out.append(F.coalesce(F.array_sort("_gone"), F.array().cast("array<int>")).alias(removed_col))
    return joined.select(*out)
