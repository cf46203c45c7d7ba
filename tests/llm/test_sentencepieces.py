import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from salesmart.llm.encoding import tokenizer_path
from salesmart.llm.sentencepieces import (PIECE_MODEL, PieceEncoder, decode_documents, encode_documents,
                                          suffix_array)


@pytest.fixture(scope="module")
def model():
    return tokenizer_path(name=PIECE_MODEL)


def test_suffix_array_sorts_by_depth():
    text = np.array(random.Random(1).choices(range(3), k=500))
    suffixes = [text[i:i + 16].tolist() for i in suffix_array(text, 16)]
    assert suffixes == sorted(suffixes)


def test_equals_the_library_and_decodes_to_the_text(documents, model):
    chance = random.Random(3)
    rows = [None, "", " ", "   ", "a", "  a  b \n c\t\x00 d  ", "ﬁ Å ① 漢字 🎉🎉", "▁x ▁", "</s> <s> <0x0A>",
            "a" * 300, "the" * 2000 + " end", "=" * 70, "word " * 9000]
    rows += ["".join(chance.choice(["th", "e", "in", "g", " ", "  ", "\n", "é", "ß", "A", "1", ".", "tion", "漢"])
                     for _ in range(chance.randrange(200))) for _ in range(300)]
    library = SentencePieceProcessor(model_file=model)
    rows = list(enumerate(rows))
    got = {r.doc_id: r for r in decode_documents(
        encode_documents(documents(*rows).repartition(4), model), model).collect()}
    for doc_id, text in rows:
        assert got[doc_id].ids == library.encode(text or ""), (text or "")[:99]
        assert got[doc_id].text == (text or "").replace("▁", " ")


def test_empty_table(documents, model):
    assert decode_documents(encode_documents(documents(), model), model).count() == 0
