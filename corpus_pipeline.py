"""From raw documents to packed training sequences.

Toxic documents and documents in no known language go, one document of each group of near
duplicates stays, and what is left is packed. Each stage is written as Parquet and read
again as the next one's input:

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/out/sequences")

Each stage decides on rows, whatever their ids: repeated and missing ids are allowed. Null and
empty texts are not toxic, but have no letters, so they go with the languages; equal rows are near
duplicates; very long texts are read whole; an empty table gives no sequences. Columns other than
doc_id, text and lang may have any name and are passed on.

``/data/corpus`` holds ``documents.parquet`` and ``labels.parquet``; TOKENIZER_DIR names the
folder with the tokenizer files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerline.llm import language_id, ngram_join, packing, toxicity
from ledgerline.llm.queries import table, tokenizer_file
from ledgerline.session import write_through

#: Documents at least this likely to be toxic go.
TOXIC = 0.5
HAS_LETTERS = r"text rlike '\\p{L}'"
#: A text is in no known language if its letters cost more than so many times what the language's own texts need at most,
FAR_ABOVE = 1.4
#: besides so many bits for a name or key, which weigh much in a short text.
SPARE_BITS = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity field, trained on the folder's labels, does not find toxic."""
    train = toxicity.labelled_texts(docs, table(spark, sf_dir, "labels"))
    score = toxicity.toxicity_score(spark, toxicity.train_toxicity_field(train))
    return docs.filter(score(F.col("text").cast("string")) < TOXIC)


def letters_of(text: str) -> Column:
    """A text column's words of letters."""
    return F.regexp_replace(text, r"[^\p{L}\p{M}]+", " ")


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters, in a language that the corpus states for other documents, if it states any.

    Only letters count, as numbers, keys and signs cost much in any language. A text whose letters
    cost far more than those of texts known to be in its nearest language is in none of them.
    """
    letters = letters_of("text")
    labelled = language_id.labelled_texts(docs.select(letters.alias("text"), "lang").filter(HAS_LETTERS))
    if labelled.empty:
        return docs.filter(HAS_LETTERS)
    trees = language_id.build_trees(list(labelled["text"]), list(labelled["lang"]))
    most = F.create_map(*(F.lit(x) for k, bits in language_id.left_out_lengths(labelled).items() for x in (k, FAR_ABOVE * bits)))
    found = language_id.nearest_language(spark, trees)(letters)
    known = found["bits_per_byte"] <= most[found["lang_pred"]] + SPARE_BITS / F.octet_length(letters)
    return docs.filter((found["lang_pred"] != language_id.UNDETERMINED) & known)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates: that with the smallest id, or any if none has an id.

    Ids may repeat or be missing, so the documents are written once with a key for each row.
    """
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    keyed = write_through(docs.toDF(*names.values()).withColumn("key", F.monotonically_increasing_id()), "corpus-keyed")
    classes = ngram_join.near_duplicates(keyed, "key", names["text"]).select("key", "component_id")
    ids = keyed.select("key", F.col(names["doc_id"]).alias("id"))
    first = classes.join(ids, "key").groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "key"))["key"].alias("key"))
    rejected = classes.select("key").join(first.select("key"), "key", "left_anti")
    return keyed.join(rejected, "key", "left_anti").drop("key").toDF(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of all documents that are left."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_through(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
