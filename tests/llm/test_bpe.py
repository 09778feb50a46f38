import os

from pyspark.sql import functions as F

from lakemetrics.llm.bpe import BpeColumns
from llm.brute import DOCS, ODD

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

#: Made up for the test: case, accents in two forms, contractions, control characters, special tokens.
TEXTS = [
    "Hello there's I'LL étranger e\u0301t 12.5 ???!", "ΟΔΟΣ İstanbul ẞ ﬁ", "a<|endoftext|>b <|startoftext|>",
    "x\x1cy\x85z\u00a0\u3000w\u200b", "\U0001F600\U0001F600 中文字", "a" * 3000, "ththththth " * 50, "\x00\x7f\xad",
]


def test_ids_and_decoded_text_match_the_tokenizers_library(spark, small):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(PATH)
    docs = spark.createDataFrame(ODD + [(50 + i, t, "en", "a", 0) for i, t in enumerate(TEXTS)], DOCS)
    docs = docs.unionByName(spark.read.parquet(f"{small}/documents.parquet"))
    bpe = BpeColumns(spark, PATH)
    rows = docs.select("text", bpe.encode("text").alias("ids")).select("*", bpe.decode("ids").alias("decoded")).collect()
    assert len(rows) > 200
    for r in rows:
        want = reference.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == want, r.text[:80]
        assert r.decoded == reference.decode(want, skip_special_tokens=False)


def test_empty_table(spark):
    bpe = BpeColumns(spark, PATH)
    assert spark.createDataFrame([], DOCS).select(bpe.decode(bpe.encode(F.col("text")))).count() == 0
