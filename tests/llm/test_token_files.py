import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from reelfold.llm import encoding, simple8b
from reelfold.llm.encoding import Encoder, resolve_tokenizer_path
from reelfold.llm.token_files import Shard, read_token_files, write_token_files
from tests.llm import brute_force
from tests.llm.support import make_docs_df, make_dirty_docs_df, generate_words
from tests.support import rows

VOCABULARY = "byte_bpe_50k.json"
RUNS = st.lists(
    st.tuples(st.integers(0, 32), st.integers(1, 700)), min_size=1, max_size=8
)


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(
    spark, monkeypatch, vocabulary
):
    monkeypatch.setattr(encoding, "_SLOTS", 1000)
    fragments = [
        *"   \n\n\t\r..,'sAé1<>Σİ中😀\0\x1c\x85\xa0",
        "the",
        "'ll",
        "< >",
        "<|endoftext|>",
    ]
    fragments += [*map(chr, (0x0301, 0x2003, 0x3000)), "\0" * 12, "a" * 23]
    rng = random.Random(2)
    encoder = Encoder(spark, resolve_tokenizer_path(vocabulary))
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    expected = list(
        brute_force.encode_texts(dict(enumerate(texts)), vocabulary).values()
    )
    for start in range(0, len(texts), 2000):
        values, offsets = encoder(pa.array(texts[start : start + 2000]))
        actual = [ids.tolist() for ids in np.split(values, offsets[1:-1])]
        assert actual == expected[start : start + 2000]


def test_encodes_full_text_when_tokenizer_merges_across_words(spark, tmp_path):
    tokenizer = Tokenizer(models.BPE({"f": 1, " ": 2, "f ": 3, "t": 0}, [("f", " ")]))
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    assert Encoder(spark, path, end_id=9)(pa.array(["f t"])).values.tolist() == [
        3,
        0,
        9,
    ]


@settings(deadline=None)
@given(RUNS, st.integers(0, 100))
def test_token_ids_round_trip_and_support_random_access(runs, seed):
    rng = np.random.default_rng(seed)
    ids = np.concatenate(
        [rng.integers(0, 1 << bits, run_length, "<u4") for bits, run_length in runs]
    )
    ids[rng.integers(len(ids), size=3)] = 2**32 - 1
    assert np.array_equal(simple8b.decode(*simple8b.encode(ids)[:2])[: len(ids)], ids)
    shard = Shard.of(np.array([1]), np.array([len(ids)]), ids)
    start, stop = sorted(rng.integers(len(ids) + 1, size=2))
    assert np.array_equal(shard.ids(0, len(ids)), ids)
    assert np.array_equal(shard.ids(start, stop), ids[start:stop])


def test_packs_small_ids_densely_and_escapes_outliers():
    ids = np.full(1024, 6, "<u4")
    ids[1] = 4_000_000_000
    encoded = simple8b.encode(ids)
    assert encoded.escapes.tolist() == [4_000_000_000] and len(encoded.words) == 52
    assert encoded.words[0] == 4 << 60 | int("111" * 18 + "001" + "111", 2)
    assert simple8b.encode(np.zeros(1024, "<u4")).words[:4].tolist() == [0] * 4


def test_edge_case_documents_round_trip_in_order(spark, tmp_path, without_broadcasts):
    rng = random.Random(3)
    output_dir = str(tmp_path / "50% of é")
    texts = {
        doc_id: " ".join(generate_words(rng, 40))
        for doc_id in rng.sample(range(-99, 99), 60)
    }
    texts |= {2**62: None, 100: "", 101: "x" * 100_000, 102: "tie", 103: "tie"}
    encoder = Encoder(spark, resolve_tokenizer_path(VOCABULARY))
    write_token_files(
        make_dirty_docs_df(spark, texts), encoder, output_dir, shard_tokens=500
    )
    expected, offset = [], 0
    for doc_id, ids in sorted(brute_force.encode_texts(texts, VOCABULARY).items()):
        expected.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)

    shard_paths = list((tmp_path / "50% of é/shards").iterdir())
    shard_paths[0].with_name("left-by-a-lost-task.s8b").write_bytes(
        shard_paths[0].read_bytes()
    )
    assert (
        len(shard_paths) > 1 and rows(read_token_files(spark, output_dir)) == expected
    )
    with pytest.raises(ValueError, match="cut short"):
        Shard.parse(shard_paths[0].read_bytes()[:-4])
    with pytest.raises(FileExistsError):
        write_token_files(make_docs_df(spark, texts), encoder, output_dir)


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        make_docs_df(spark, {}),
        Encoder(spark, resolve_tokenizer_path(VOCABULARY)),
        str(tmp_path),
    )
    assert rows(read_token_files(spark, str(tmp_path))) == []
