import random

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import elias_fano
from salesmart.llm.encoding import WordEncoder, tokenizer_path, word_encoder
from salesmart.llm.packing import (assemble_sequences, encode_pieces, pack_documents, place_pieces,
                                   plan_packing)
from salesmart.llm.token_files import read_token_files, segment_starts, write_token_files
from salesmart.session import new_run_dir

# Odd texts made up for the test: marks, digits, special-token strings, rare white space.
TEXTS = [None, "", " \t", "Don't stop 'b", "x\x0bÉ é́ ́x ΑΣ a\x1cb \x85q\xa0z 12 3'll<|endoftext|> <|X|>q",
         "''' 't s", "word, Word WORD. (word)", "lorem " * 9000, "a" * 3000]


@pytest.fixture(scope="module")
def expected():
    encode = WordEncoder(tokenizer_path()).tokenizer.encode
    return lambda text, end: encode(text or "", add_special_tokens=False).ids + [end]


def test_elias_fano_round_trip():
    chance = random.Random(1)
    for values in ([], [0], [7], [0, 0, 5, 5, 900_000], sorted(chance.randrange(10**9) for _ in range(3000)),
                   list(range(500))):
        coded = elias_fano.EliasFano(b"xx" + elias_fano.encode(np.array(values, np.int64)), 2)
        for start, stop in [(0, len(values)), (3, 3), *((i, min(i + 9, len(values))) for i in range(0, len(values), 7))]:
            assert coded.select(start, stop).tolist() == values[start:stop]


def test_files_hold_whole_documents_in_order(spark, documents, expected):
    rows = list(enumerate(TEXTS * 3))
    path = new_run_dir(spark, "token-test")
    write_token_files(documents(*rows).repartition(4), path, tokenizer_path())
    got = read_token_files(spark, path).join(segment_starts(spark, path), ["part", "segment"]).collect()
    at = 0
    for (doc_id, text), r in zip(rows, sorted(got, key=lambda r: r.doc_id), strict=True):
        ids = expected(text, 2)
        assert (r.doc_id, r.segment_start + r.start_in_segment, r.n_tokens) == (doc_id, at, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        at += len(ids)


def test_missing_ids_and_empty_table(spark, documents):
    path = new_run_dir(spark, "token-test")
    write_token_files(documents((None, "a"), (None, "b"), (-5, "c"), (-5, "c")), path, tokenizer_path())
    assert sorted(str(r.doc_id) for r in read_token_files(spark, path).collect()) == ["-5", "-5", "None", "None"]
    path = new_run_dir(spark, "token-test")
    write_token_files(documents(), path, tokenizer_path())
    assert read_token_files(spark, path).count() == 0


def test_tasks_share_an_encoder_that_still_gives_exact_ids(expected):
    encoder = word_encoder(tokenizer_path())
    for texts in (TEXTS, TEXTS[::-1]):
        assert word_encoder(tokenizer_path()) is encoder
        ids, bounds = encoder.encode(pa.array(texts, pa.string()), 2)
        assert [run.tolist() for run in np.split(ids, bounds[1:-1])] == [expected(text, 2) for text in texts]


def best_fit_decreasing(lengths, capacity):
    free = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, f in enumerate(free) if f >= n]
        if fits:
            free[min(fits, key=lambda i: free[i])] -= n
        else:
            free.append(capacity - n)
    return sorted(free)


def test_plan_equals_one_by_one_packing():
    chance = random.Random(3)
    for capacity in (1, 7, 64, 100):
        for size in (0, 1, 50, 600):
            lengths = [min(capacity, 1 + int(chance.expovariate(3 / capacity))) for _ in range(size)]
            counts = {n: lengths.count(n) for n in set(lengths)}
            plan, filled = plan_packing(counts, capacity), {}
            for n in counts:
                runs = [r for r in plan.tolist() if r[0] == n]
                for rank in range(counts[n]):
                    _, first, sequence, each, offset = [r for r in runs if r[1] <= rank][-1]
                    filled.setdefault(sequence + (rank - first) // each, []).append(
                        (offset + (rank - first) % each * n, n))
            for parts in filled.values():
                end = 0
                for offset, n in sorted(parts):
                    assert offset == end
                    end += n
            assert sorted(capacity - sum(n for _, n in p) for p in filled.values()) == \
                best_fit_decreasing(lengths, capacity)


def test_packed_pieces_hold_whole_documents(documents, expected):
    rows = list(enumerate(TEXTS * 5))
    placed = pack_documents(documents(*rows).repartition(4), tokenizer_path()).cache()
    got, sequences = {}, {}
    for r in placed.collect():
        assert len(r.ids) == 4 * r.length
        got.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for doc_id, text in rows:
        ids, pieces = expected(text, 1), sorted(got[doc_id], key=lambda r: r.piece)
        assert [p.start for p in pieces] == list(range(0, len(ids), 4096))
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == ids
    whole = {r.sequence_id: r for r in assemble_sequences(placed).collect()}
    for number, parts in sequences.items():
        parts = sorted(parts, key=lambda r: r.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        assert whole[number].n_tokens <= 4096
        assert whole[number].ids == b"".join(p.ids for p in parts)


def test_packing_an_empty_table(documents):
    pieces = encode_pieces(documents(), tokenizer_path())
    assert place_pieces(pieces).count() == 0
