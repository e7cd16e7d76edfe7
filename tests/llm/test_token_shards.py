import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterline.llm import encoding, queries
from meterline.llm.grammar import Grammar
from meterline.llm.token_shards import (
    read_token_shards,
    iter_shards,
    write_token_shards,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_doc_rows,
    prose,
    make_df_with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_tuples


def get_tokenizer_path(name=queries.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_token_rows(rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    offset = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes()
        offset += len(token_ids)


SEQUENCES = {
    "one id": [7],
    "one long run": [3] * 100_001,
    "a repeated passage": list(range(300)) * 40,
    "few ids": np.random.default_rng(1).integers(0, 4, 50_000),
    "more ids than 16 bits hold": np.tile(
        np.random.default_rng(2).permutation(70_000), 6
    ),
}


@pytest.mark.parametrize("name", SEQUENCES)
def test_grammar_round_trips_arbitrary_ranges(name):
    token_ids = np.array(SEQUENCES[name])
    rng = random.Random(3)
    grammar = Grammar.compress(token_ids)
    random_ranges = [sorted(rng.choices(range(len(token_ids)), k=2)) for _ in range(20)]
    for start, stop in [(0, len(token_ids)), *random_ranges]:
        assert np.array_equal(grammar.expand(start, stop), token_ids[start:stop])


def test_grammar_compresses_repeats_into_nested_rules():
    grammar = Grammar.compress(np.array(SEQUENCES["one long run"]))
    assert len(grammar.sequence) < 30 and grammar.lengths.max() > 10_000
    passage = np.random.default_rng(4).integers(0, 1_000, 300)
    assert len(Grammar.compress(np.tile(passage, 40)).sequence) < 100


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_encoders_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(encoding, "_MAX_REMEMBERED_WORDS", 2_000)
    rng = random.Random(5)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    whitespace_chars = "   \n\n\t\r\x85\xa0\x1c\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
    fragments = [*whitespace_chars, *"<.,'s7é\N{TAXI}", "the", "'ll", "<|endoftext|>"]
    encoder = encoding.create_encoder(Path(get_tokenizer_path(name)).read_text())
    for batch_size in (1, *[500] * 8):
        texts = [
            "",
            *(
                "".join(rng.choices(fragments, k=size % 25))
                for size in range(1, batch_size)
            ),
        ]
        token_ids, end_offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, end_offsets[:-1])
        ] == expected


@pytest.mark.parametrize(
    "rows", [[], make_doc_rows([*EDGE_CASE_TEXTS, *map(prose, range(30))])[::-1]]
)
def test_shards_contain_all_documents_in_order(spark, tmp_path, rows):
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in compute_expected_token_rows(rows)
    ]
    data_dir = write_corpus(tmp_path, documents=rows)
    assert_same_rows(queries.token_shard_contents(spark, data_dir), expected)


@pytest.mark.usefixtures("tight_limits")
def test_doc_id_range_read_prunes_unrelated_shards(spark, tmp_path):
    rows = [(n * 7 % 1_000, prose(n, 12)) for n in range(1_000)]
    docs_df = make_df_with_conflicting_columns(spark, rows, DOCS_SCHEMA, "tie", "start")
    target_dir = tmp_path / "a [1]"
    write_token_shards(
        docs_df, str(target_dir), get_tokenizer_path(), end_id=2, shard_text_bytes=50
    )
    expected = list(compute_expected_token_rows(rows))
    shard_files = sorted((target_dir / "shards").glob("*.rpt"))
    assert len(shard_files) > 8
    assert_same_rows(read_token_shards(spark, str(target_dir)), expected)

    # Deliberately corrupt the last shard file; the range reads below must skip it.
    corrupted_bytes = shard_files[-1].read_bytes()[:-9] + b"\1" * 8 + b"\0"
    shard_files[-1].write_bytes(corrupted_bytes)
    with pytest.raises(ValueError, match="damaged"):
        list(iter_shards(corrupted_bytes))
    assert (
        sorted(collect_tuples(read_token_shards(spark, str(target_dir), (100, 299))))
        == expected[100:300]
    )
    assert read_token_shards(spark, str(target_dir), (-9, -1)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, str(target_dir), get_tokenizer_path(), end_id=2)
