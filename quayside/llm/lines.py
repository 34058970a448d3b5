"""Remove lines that repeat an earlier line, exactly or with one word changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.decode import fence
from quayside.llm.tables import DOCUMENT_COLUMNS, keep, texts_by_id
from quayside.llm.words import WORD_PATTERN
from quayside.sources.tables import read_table

#: Shorter lines are duplicates only if they are equal.
LEAST_WORDS = 10


def _lines(documents: DataFrame) -> DataFrame:
    """doc_id, line_no (from 0) and line of every line that isn't blank."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(WORD_PATTERN))


def _halves(words: Column) -> list[Column]:
    """Keys of the line's first and last halves, some of them equal.

    Of two lines that differ in one word, one half is the same. Lines that
    differ in length by one word agree on where it ends, since each line gives
    the halves of its own length and of one word less.
    """
    n = F.size(words)
    first = [F.xxhash64(F.lit("first"), F.slice(words, 1, F.floor((n - i) / 2).cast("int"))) for i in (0, 1)]
    last = [F.ceil((n - i) / 2).cast("int") for i in (0, 1)]
    return [*first, *(F.xxhash64(F.lit("last"), F.slice(words, n - k + 1, k)) for k in last)]


#: More lines than any text has.
_MOST_LINES = 2**31


def _number(doc_id: Column, line_no: Column) -> Column:
    """A line's place as one number in the order of places, whose minimum Spark can find without sorting."""
    return doc_id.cast("decimal(19,0)") * F.lit(_MOST_LINES).cast("decimal(10,0)") + line_no.cast("decimal(10,0)")


def _place(number: str) -> Column:
    """The place (doc_id, line_no) that a number stands for."""
    line_no = f"pmod({number}, {_MOST_LINES}BD)"
    return F.expr(f"struct(cast(({number} - {line_no}) div {_MOST_LINES}BD AS bigint) AS doc_id, cast({line_no} AS int) AS line_no)")


def _pair(words: Column, i: Column, j: Column) -> Column:
    """Hash of two words, of 40 bits, so that a line's sum fits. Beyond either end there is no word, which get() returns as null."""
    return F.shiftrightunsigned(F.xxhash64(F.get(words, i), F.lit(1), F.get(words, j)), 24)


def _variants(lines: DataFrame) -> DataFrame:
    """The deletion neighbourhood of each line (number, words): itself (gone is -1) and itself without each of its words, as hashed keys.

    A key adds up the hashes of all neighbouring words. Leaving out a word
    changes three of them, so all of a line's keys take one pass over it,
    whatever its length. Columns: number, variant and gone.
    """
    words, pairs = F.col("words"), F.col("pairs")
    # The sums are columns of their own: within the function below they would be computed again for each word.
    lines = lines.withColumn("pairs", F.transform(F.sequence(F.lit(0), F.size(words)), lambda i: _pair(words, i - 1, i)))
    lines = lines.withColumn("whole", F.aggregate(pairs, F.lit(0).cast("long"), lambda total, pair: total + pair))
    without = F.transform(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.struct(
        (F.col("whole") - F.get(pairs, i) - F.get(pairs, i + 1) + _pair(words, i - 1, i + 1)).alias("variant"), i.alias("gone")
    ))
    return lines.select("number", F.inline(F.concat(F.array(F.struct(F.col("whole").alias("variant"), F.lit(-1).alias("gone"))), without)))


def _without(words: str, gone: str) -> Column:
    return F.expr(f"filter({words}, (w, i) -> i <> {gone})")


def repeated_lines(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every line that repeats an earlier one, with the place of the line that stays.

    ``documents`` has doc_id and text; other columns are ignored. Lines are in
    order of doc_id, then of their place. A line goes if an earlier line is
    equal, or if it has at least ``least_words`` words and an earlier line
    becomes equal to it by inserting, deleting or replacing one word. Returns
    doc_id, line_no (from 0), first_doc_id, first_line_no and equal.

    Blank lines never count, nor do rows without a doc_id. A null or empty text has no lines. Rows with equal
    doc_id are taken for one document. An empty table gives an empty result.

    Equal lines are settled first, by hash. Of each different line one
    occurrence goes on, and only if another line shares a half with it. These
    few lines emit their deletion neighbourhoods. Lines that meet in a variant
    are all within the bound of the earliest there, so each is compared with
    that one only, however many they are.
    """
    # Places are numbers and keys are columns of their own, so that Spark gathers them
    # in hash tables; with structs or arrays it would sort all lines.
    documents = texts_by_id(documents)
    words, number = F.col("words"), _number(F.col("doc_id"), F.col("line_no")).alias("number")
    # A line of one word less can't go, but a longer one can go for it.
    keys = {f"half{i}": F.when(F.size(words) >= least_words - 1, half) for i, half in enumerate(_halves(words))}
    lines = _lines(documents).withColumn("words", F.split("line", " "))
    lines = keep(lines.select(F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g"), number, *(key.alias(name) for name, key in keys.items())), "lines-all")
    seen = lines.groupBy("h", "g").agg(F.min("number").alias("number"), F.count("*").alias("n"), *(F.max(name).alias(name) for name in keys))
    seen = keep(seen, "lines-seen")

    halves = seen.where("half0 IS NOT NULL").select("number", F.explode(F.array_distinct(F.array(*keys))).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1").select("half")
    rivals = halves.join(shared, "half").select(_place("number").alias("place"))
    # A document's own lines only, so the arrays are no longer than its text.
    wanted = rivals.groupBy("place.doc_id").agg(F.collect_set("place.line_no").alias("wanted"))
    # The fence has each text split once, not once for each line.
    texts = fence(documents.join(wanted, "doc_id").select("doc_id", "wanted", F.split("text", "\n").alias("all")))
    picked = F.transform("wanted", lambda i: F.struct(i.alias("line_no"), F.get("all", i).alias("line")))
    texts = texts.select("doc_id", F.inline(picked)).where("line IS NOT NULL").select(number, F.split("line", " ").alias("words"))
    texts = keep(texts.dropDuplicates(["number"]), "lines-words")

    near = keep(_variants(texts), "lines-variants")
    # Replaced: both lines lack a word at the same place. Inserted or deleted: one line is whole, the other lacks a word.
    lacking, whole = near.where("gone >= 0"), near.where("gone = -1")
    earliest = F.min("number").alias("to")
    replaced = lacking.join(lacking.groupBy("variant", "gone").agg(earliest), ["variant", "gone"]).withColumn("to_gone", F.col("gone"))
    shorter = lacking.join(whole.groupBy("variant").agg(earliest), "variant").withColumn("to_gone", F.lit(-1))
    longer = whole.join(lacking.groupBy("variant").agg(earliest, F.min_by("gone", "number").alias("to_gone")), "variant")
    met = replaced.unionByName(shorter).unionByName(longer).where("to < number")
    own, other = texts.where(F.size(words) >= least_words).select("number", F.col("words").alias("x")), texts.select(F.col("number").alias("to"), F.col("words").alias("y"))
    confirmed = met.join(own, "number").join(other, "to").where(_without("x", "gone") == _without("y", "to_gone"))
    nearest = confirmed.groupBy("number").agg(F.min("to").alias("to"))

    # A line that occurs once and one that occurs often have the same fate: the nearest earlier line, or else the first equal one.
    fate = seen.join(nearest, "number", "left").where("n > 1 OR to IS NOT NULL").select(
        "h", "g", F.coalesce("to", "number").alias("to"), F.col("to").isNull().alias("equal")
    )
    gone = lines.select("h", "g", "number").join(fate, ["h", "g"]).where("number <> to")
    return gone.select(_place("number").alias("place"), _place("to").alias("to"), "equal").select(
        "place.doc_id", "place.line_no", F.col("to.doc_id").alias("first_doc_id"), F.col("to.line_no").alias("first_line_no"), "equal"
    )


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents (doc_id, text, lang, source, n_chars) without their repeated lines; other columns go.

    A document of which nothing is left but blank lines goes too; one that had
    no line to lose stays as it is.
    """
    documents = documents.select(*DOCUMENT_COLUMNS)
    gone = repeated_lines(documents).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))
    left = F.array_join(F.expr("filter(split(text, '\\n'), (line, i) -> NOT array_contains(gone, i))"), "\n")
    rows = documents.join(gone, "doc_id", "left").withColumn("text", F.when(F.col("gone").isNull(), F.col("text")).otherwise(left))
    rows = rows.where(F.col("gone").isNull() | F.col("text").rlike(r"\S"))
    n_chars = F.when(F.col("gone").isNull(), F.col("n_chars")).otherwise(F.length("text"))
    return rows.withColumn("n_chars", n_chars.cast(documents.schema["n_chars"].dataType)).select(*documents.columns)


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeated lines of all documents."""
    return repeated_lines(read_table(spark, data_dir, "documents"))
