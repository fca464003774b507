import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparekeep.llm import token_counts
from sparekeep.llm.texts import Texts
from sparekeep.llm.token_counts import TokenCountCache
from sparekeep.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    docs_frame,
    in_order,
    random_text,
    with_conflicting_columns,
)

DOCUMENTS = [
    (1, "Hello, world"),
    (1, "Hello, world"),
    (2, "Hello, world"),
    (None, "  spaces \r\n é 中文 <|endoftext|> <s>"),
    (4, None),
    (5, ""),
    (6, random_text(6, 60_000)),
]


def expected_token_counts(count_tokens):
    texts = ((doc_id, text or "") for doc_id, text in DOCUMENTS)
    return in_order(
        (doc_id, len(text.encode()), count_tokens(text)) for doc_id, text in texts
    )


def test_counts_match_reference_and_are_cached_per_tokenizer(spark, tmp_path):
    docs = with_conflicting_columns(docs_frame(spark, DOCUMENTS))
    cache = TokenCountCache(spark, tmp_path)
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    byte_bpe = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    sp_model = SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model")

    actual = cache.count(docs, Vocabulary.read("byte_bpe_50k.json")).collect()
    assert in_order(actual) == expected_token_counts(
        lambda text: len(byte_bpe.encode(text))
    )
    actual = cache.count(
        docs, Vocabulary.read("piece_bpe_32k.model", tokenizer_dir)
    ).collect()
    assert in_order(actual) == expected_token_counts(
        lambda text: len(sp_model.encode(text))
    )
    assert cache.entries().count() == 2 * 4


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_counts_match_full_text_encoding(name):
    symbols = [
        *"  \n\t\r,.!'sZ7é×中\xa0\x85\u2003\x1c\0",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(symbols, k=rng.randrange(12))) for _ in range(20_000)]
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
    count_tokens = Vocabulary.read(name).counter()
    for batch in (texts[:9000], [""], texts[9000:]):
        expected = tokenizer.encode_batch(batch, add_special_tokens=False)
        assert count_tokens(Texts.of(pa.array(batch))).tolist() == list(
            map(len, expected)
        )


def test_only_cache_misses_are_encoded(spark, tmp_path, monkeypatch, cluster_like):
    vocabulary = Vocabulary.read("byte_bpe_50k.json")
    encode = token_counts._encode
    miss_counts = []

    def encode_spy(docs, misses, vocabulary):
        miss_counts.append(misses.count())
        return encode(docs, misses, vocabulary)

    monkeypatch.setattr(token_counts, "_encode", encode_spy)
    for texts in [[], ["a", "a", "a b"], ["a b", "a b c"], ["a", "a b c"]]:
        docs = docs_frame(spark, list(enumerate(texts)))
        counts = in_order(
            TokenCountCache(spark, tmp_path).count(docs, vocabulary).collect()
        )
        assert [tokens for *_, tokens in counts] == [
            len(text.split()) for text in texts
        ]
    assert miss_counts == [2, 1]


def test_rejects_unknown_file_extension():
    with pytest.raises(ValueError, match="ends in"):
        Vocabulary.read("ranks.txt")
