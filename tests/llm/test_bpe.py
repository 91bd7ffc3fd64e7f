"""Test BPE encoding and decoding against the `tokenizers` library."""

import json
import os
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from bunkhouse.llm import bpe
from bunkhouse.llm.arrays import Lists
from bunkhouse.llm.merges import SHORT_WORD_THRESHOLD, MergeTable, apply_merges
from tests.llm.support import make_documents, random_text
from tests.support import to_multiset, make_df, collect_tuples


def tokenizer_file(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def edge_case_texts():
    rng = Random(1)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        "\xa0",
        "\x85",
        "\x1c",
        "\u3000",
        "\0",
        "'s",
        "'LL",
        "the",
    ]
    fragments += [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "é",
        "\u0301",
        "İ",
        "ΟΔΟΣ",
    ]
    fragments += ["ing", "12", "!?", "½", "ß", "한", "家", "🏠", "</w>"]
    code_points = [
        code_point for code_point in range(0x20000) if not 0xD800 <= code_point < 0xE000
    ]
    return [
        *[
            None,
            "",
            " ",
            "a" * 5000,
            random_text(30_000, 2),
            random_text(3000, 3).replace(" ", ""),
            "=" * 1001,
        ],
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)),
        *("".join(map(chr, rng.choices(code_points, k=40))) for _ in range(500)),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    texts = edge_case_texts()
    vocabulary = bpe.read_vocabulary(tokenizer_file(name))
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoded_df = make_documents(spark, texts).select(
        "doc_id", bpe.encode("text", vocabulary).alias("token_ids")
    )
    actual = sorted(
        collect_tuples(
            encoded_df.withColumn("decoded", bpe.decode("token_ids", vocabulary))
        )
    )
    for (_, token_ids, decoded), text in zip(actual, texts, strict=True):
        assert (
            token_ids
            == reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        ), repr(text)
        assert decoded == reference_tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        assert decoded == (text or "") or vocabulary.separator


def test_apply_merges_matches_naive_bpe_with_out_of_order_merges():
    rng = Random(4)
    pairs = rng.sample([(left, right) for left in range(8) for right in range(8)], 30)
    merges = [(*pair, rng.randrange(8)) for pair in pairs]

    def apply_naive_bpe(word):
        while candidates := [
            (pairs.index(pair), i)
            for i, pair in enumerate(pairwise(word))
            if pair in pairs
        ]:
            rank, i = min(candidates)
            word = [*word[:i], merges[rank][2], *word[i + 2 :]]
        return word

    words = [
        rng.choices(range(8), k=length)
        for length in [*range(30), SHORT_WORD_THRESHOLD, SHORT_WORD_THRESHOLD + 1, 300]
        * 3
    ]
    merged = apply_merges(
        Lists.of_lengths(np.array(sum(words, [])), list(map(len, words))),
        MergeTable.of(merges),
    )
    assert merged.to_arrow().to_pylist() == list(map(apply_naive_bpe, words))


def test_tokenizes_rows_with_duplicate_or_null_ids(spark):
    vocabulary = bpe.read_vocabulary(tokenizer_file("word_bpe_49k.json"))
    encoded_df = bpe.tokenize_documents(
        make_documents(spark, [(1, "a b"), (1, "a b"), (None, None)]), vocabulary
    )
    assert to_multiset(encoded_df.drop("token_ids")) == to_multiset(
        [(1, 2, "a</w> b</w>")] * 2 + [(None, 0, "")]
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    vocabulary = bpe.read_vocabulary(tokenizer_file("word_bpe_49k.json"))
    df = make_df(spark, [(None,), ([],), ([0, None, -1, 10**6, 2],)], "ids array<int>")
    assert collect_tuples(df.select(bpe.decode("ids", vocabulary))) == [
        ("",),
        ("",),
        ("! #",),
    ]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(Path(tokenizer_file("word_bpe_49k.json")).read_bytes())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="a plain BPE model"):
        bpe.read_vocabulary(f"{tmp_path}/dropout.json")
