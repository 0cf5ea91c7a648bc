import hashlib
import json
import os
import random
import struct
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows
from typefill.llm import queries
from typefill.llm.bpe import BpeTokenizer, PrefixEncoder

TOKENIZER_EDGE_CASES = [
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext <|<|endoftext|>|>",
    "It's they'RE we'll 'tis ''s o'clock",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} J\N{COMBINING CARON} ﬁ Ⅻ ½ ǅ",
    "literal</w> </w>",
    "a\x85b\N{LINE SEPARATOR}c\N{IDEOGRAPHIC SPACE}d\N{ZERO WIDTH SPACE}e",
    "!" * 1001 + "haha" * 500,
]


def get_tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_bpe_encode(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        _, pos = min(candidates)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@given(
    st.randoms(use_true_random=False), st.lists(st.text("ab", min_size=1), max_size=20)
)
@settings(deadline=None, max_examples=300)
def test_prefix_encoder_matches_reference_bpe(rng, words):
    tokens, merges = ["a", "b"], []
    for _ in range(16):
        pair = (rng.choice(tokens), rng.choice(tokens))
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    encoder = PrefixEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    words = words + sorted(words + [token for token in tokens if len(token) < 60])
    for word, ids in zip(words, encoder.encode(words), strict=True):
        assert [tokens[token_id] for token_id in ids] == reference_bpe_encode(
            word, merges
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, name):
    rng = random.Random(1)
    characters = [chr(n) for n in [*range(0xD800), *range(0xE000, 0x20000)]]
    texts = (
        EDGE_CASE_TEXTS
        + TOKENIZER_EDGE_CASES
        + [generate_text(1, 20_000), "word", "word"]
    )
    texts += [
        "".join(rng.choices(characters[:size], k=4000)) for size in (128, 900, None)
    ]
    texts += [" ".join(f"{c} a{c}B {c}'s 1{c}! {c}{c}" for c in characters[:0x300])]
    tokenizer = BpeTokenizer(spark, get_tokenizer_path(name))
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    encoded_df = (
        make_documents_df(spark, texts)
        .coalesce(1)
        .withColumn("ids", tokenizer.encode("text"))
    )
    for row in collect_sorted_by_id(
        encoded_df.withColumn("decoded", tokenizer.decode("ids"))
    ):
        expected_ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected_ids, row.text
        assert row.decoded == reference.decode(expected_ids, skip_special_tokens=False)


def test_handles_unknown_ids_nulls_and_empty_input(spark):
    tokenizer = queries.load_tokenizer(spark)
    rows = [(0, [320, 99_999, -1, None, 49_407]), (1, None), (2, [])]
    ids_df = spark.createDataFrame(rows, "doc_id long, ids array<long>").coalesce(1)
    decoded_rows = collect_sorted_by_id(
        ids_df.withColumn("text", tokenizer.decode("ids"))
    )
    assert [row.text for row in decoded_rows] == ["a</w> <|endoftext|>", "", ""]
    assert make_documents_df(spark, []).select(tokenizer.encode("text")).collect() == []


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    with open(get_tokenizer_path(queries.TOKENIZER_FILE), encoding="utf-8") as file:
        config = json.load(file)
    config["model"] |= {"dropout": 0.1, "vocab": {}, "merges": []}
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BpeTokenizer(spark, str(tmp_path / "dropout.json"))


def test_round_trip_query_matches_tokenizers_library(spark, test_data):
    reference = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))
    expected = []
    for row in read_rows(test_data / "sf0.01", "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(
        queries.token_round_trip(spark, str(test_data / "sf0.01")), expected
    )
