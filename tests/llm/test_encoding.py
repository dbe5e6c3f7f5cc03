"""Token ids by known pieces equal those of the tokenizer on whole texts."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dossier.llm import wordhash
from dossier.llm.encoding import PieceEncoder
from dossier.llm.token_counts import tokenizer_json

# Parts that tokenizers treat in different ways, joined at random for the test.
PARTS = [
    "é", "—", "́", "'s", "'ll", "\"'re", "a", "B", "ing", "1", "23", ".", ",", "!!", "<|endoftext|>", "<|", "|>", " ", "  ", "\n",
    "　", "日本", "(", ")", "-", "_", "/", "=", "̸", "'", "’", "İ", "ﬁ", "²", "@", "#",
]


def thue_morse(size: int, first: int) -> str:
    return "".join("ab"[i.bit_count() % 2 ^ first] for i in range(size))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name):
    draw = np.random.default_rng(3)
    texts = ["".join(draw.choice(PARTS, draw.integers(0, 60))) for _ in range(6000)]
    same_hash = [thue_morse(1024, 0), thue_morse(1024, 1)]
    data, offsets = wordhash.buffer_of(pa.array(same_hash))
    hashes = wordhash.span_hashes(data, offsets[:-1], offsets[1:], wordhash.BYTE_VALUES)
    assert hashes[0] == hashes[1]
    texts += [*same_hash, "a" * 1_500_000 + " b", *same_hash]
    definition = tokenizer_json(name)
    plain = Tokenizer.from_str(definition)
    wanted = [e.ids for e in plain.encode_batch_fast(texts, add_special_tokens=False)]
    for kept in (2000, 1_000_000):  # the first forgets pieces again and again
        known, counter = PieceEncoder(definition, kept), PieceEncoder(definition, kept)
        for at in range(0, len(texts), 1500):
            part = pa.array(texts[at : at + 1500])
            ids, bounds = known.encoded(part)
            assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == wanted[at : at + 1500]
            assert counter.counts(part).tolist() == [len(w) for w in wanted[at : at + 1500]]
