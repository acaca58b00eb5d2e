"""Tests that token counts match the tokenizers' own counts on unchunked text."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from tallywire.llm.queries import document_tokens, read_corpus_table
from tallywire.llm.token_counts import TokenCounter, count_tokens
from tests.comparison import assert_rows
from tests.llm.corpus import make_documents, with_conflicting_columns


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def count_tokens_unchunked(path, texts):
    if path.suffix == ".model":
        return list(
            map(len, sentencepiece.SentencePieceProcessor(str(path)).encode(texts))
        )
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    return list(map(len, tokenizer.encode_batch(texts, add_special_tokens=False)))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_unchunked_counts(spark, name):
    rng, path = random.Random(0), tokenizer_file(name)
    fragments = [
        *" " * 6,
        *"\n\t\r\x1c\x85\u00a0\u2003\u3000▁é中😀'.1\u0301",
        "the",
        "'s",
        "ing",
    ]
    fragments += ["<|endoftext|>", "<s>", "\n\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += ["".join(texts) * 3, "x" * 50_000, " " * 5000]
    assert TokenCounter(path.suffix, path.read_bytes()).splits_at_spaces()
    counts_df = count_tokens(
        make_documents(spark, enumerate(texts)), str(path), batch_bytes=20_000
    )
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        enumerate(count_tokens_unchunked(path, texts)),
    )


def test_skips_chunking_when_tokens_span_words(spark, tmp_path):
    vocabulary = {
        token: token_id for token_id, token in enumerate(["x", "y", " ", "x ", "x y"])
    }
    path = str(tmp_path / "spanning.json")
    tokenizers.Tokenizer(
        tokenizers.models.BPE(vocabulary, [("x", " "), ("x ", "y")])
    ).save(path)
    assert (
        count_tokens(make_documents(spark, [(1, "x y x y")]), path).first().n_tokens
        == 3
    )


def test_document_tokens_returns_counts_for_every_document(spark, small_tables):
    rows = read_corpus_table(spark, small_tables, "documents").collect()
    counts = count_tokens_unchunked(
        tokenizer_file("byte_bpe_50k.json"), [row.text for row in rows]
    )
    assert_rows(
        document_tokens(spark, small_tables),
        [
            (row.doc_id, len(row.text.encode()), n, n > 1024)
            for row, n in zip(rows, counts)
        ],
    )


def test_handles_edge_case_rows(spark):
    path = str(tokenizer_file("byte_bpe_50k.json"))
    docs_df = with_conflicting_columns(
        make_documents(spark, [(None, None), (1, ""), (1, "")])
    )
    counts_df = count_tokens(docs_df.withColumnRenamed("size", "n_tokens"), path)
    assert_rows(counts_df.select("n_bytes", "n_tokens", "row"), [(0, 0, "row")] * 3)
    assert_rows(count_tokens(docs_df.limit(0), path), [])
