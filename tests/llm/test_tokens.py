"""Test encoding, decoding and token counts against the tokenizers library run on whole texts."""

from random import Random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_sentences,
)
from tests.support import collect_multiset, create_df, read_rows, collect_tuples
from weirline.llm.bpe import decode_documents, encode_documents
from weirline.llm.queries import PIECE_TOKENIZER, WORD_TOKENIZER, tokenizer_file
from weirline.llm.token_counts import PrefixTrie, count_tokens, read_piece_scores

BYTE_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [
    *"a B 's 'LL 12 ½ . !! Σ İ é é ́ 漢 😀 \x00 ▁ <|endoftext|> <|ENDOFTEXT|> </w>".split(
        " "
    ),
    *" \t\n\r\x0b\x1c\x85\xa0  　",
    "  ",
]


def corpus():
    rng = Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(600)]
    return [
        *enumerate(texts + [generate_sentences(rng, 20) for _ in range(50)]),
        *make_edge_case_rows(1000),
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_ids_and_decoded_texts_match_reference_tokenizer(spark, name):
    rows, path = corpus(), tokenizer_file(name)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    encoded_df = encode_documents(
        create_documents_df(spark, rows), path, block_bytes=4000, shard_words=3000
    )
    assert collect_multiset(decode_documents(encoded_df, path)) == collect_multiset(
        expected
    )
    if name == BYTE_TOKENIZER:
        assert [decoded for *_, decoded in expected] == [text or "" for _, text in rows]


def test_block_without_words_preserves_documents(spark):
    docs_df = create_documents_df(spark, [(1, None), (2, "")])
    encoded_df = encode_documents(
        docs_df, tokenizer_file(WORD_TOKENIZER), packed=True, decode=True
    )
    assert collect_multiset(encoded_df) == collect_multiset(
        [(1, b"", ""), (2, b"", "")]
    )
    assert spark.catalog.listTables() == []


def test_decoding_skips_null_and_out_of_range_ids(spark):
    rows = [(None, 1), ([49407, None, 10**6, 49406], 2)]
    encoded_df = create_df(spark, rows, "ids array<long>, decoded int")
    decoded_df = decode_documents(encoded_df, tokenizer_file(WORD_TOKENIZER))
    assert collect_tuples(decoded_df, "decoded") == [
        ("",),
        ("<|endoftext|> <|startoftext|>",),
    ]


def test_rejects_tokenizer_that_cannot_encode_words_independently(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    tokenizer.normalizer = normalizers.Prepend("x")
    tokenizer.save(path := str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="word by word"):
        encode_documents(create_documents_df(spark, []), path)


def test_token_counts_match_reference_unigram_model(spark):
    rows = corpus()
    scores = read_piece_scores(tokenizer_file(PIECE_TOKENIZER))
    fallback_pieces = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    tokenizer = Tokenizer(
        models.Unigram([*fallback_pieces, *scores.items()], 0, byte_fallback=True)
    )
    tokenizer.normalizer = normalizers.Prepend("▁")
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="never")
    encodings = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in rows]
    expected = [
        (doc_id, len(set(encoding.word_ids)), len(encoding))
        for doc_id, encoding in encodings
    ]
    assert collect_multiset(
        count_tokens(create_documents_df(spark, rows), scores)
    ) == collect_multiset(expected)


def test_total_token_count_approximates_sentencepiece(spark, small_dir):
    path = tokenizer_file(PIECE_TOKENIZER)
    rows = read_rows(small_dir, "documents")
    reference_ids = sentencepiece.SentencePieceProcessor(model_file=path).encode(
        [row[1] for row in rows]
    )
    counts_df = count_tokens(
        create_documents_df(spark, [row[:2] for row in rows]), read_piece_scores(path)
    )
    assert np.sum(collect_tuples(counts_df, "n_tokens")) == pytest.approx(
        sum(map(len, reference_ids)), rel=0.03
    )


def test_trie_reuses_shared_prefix_and_allows_different_segmentations():
    trie = PrefixTrie({"a": -1.0, "b": -5.0, "c": -5.0, "ab": -2.0, "bc": -2.0})
    assert trie.insert("ab") == 1
    prefix_node = trie.root[2]["a"][2]["b"]
    assert (trie.insert("abc"), trie.insert("abé")) == (2, 3)
    assert trie.root[2]["a"][2]["b"] is prefix_node and prefix_node[2].keys() == {
        "c",
        "é",
    }
