"""Both ways to tokenise give the same ids, on texts made up for the tests."""

from __future__ import annotations

import glob
import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from talentmart.llm.packing import vocabulary_path
from talentmart.llm.tokenizing import TextTokenizer, byte_ranks


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(17)
    letters = "abcXYZ'sdt 12  \n\t\r.,!?-é߀語👍 \u0085​　"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(3000)]
    return texts + ["", " ", "a" * 50_000, " " * 5000, "I'll it's <|endoftext|> written out", "<|endoftext|>"]


def test_ids_equal_those_of_the_vocabulary_file(texts):
    content = open(vocabulary_path(), encoding="utf-8").read()
    assert byte_ranks(json.loads(content))
    own, reference = TextTokenizer(content), Tokenizer.from_str(content)
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_other_vocabularies_work_too(texts):
    for path in glob.glob(vocabulary_path(name="*.json")):
        try:
            reference = Tokenizer.from_file(path)
        except Exception:  # a file of another format
            continue
        own = TextTokenizer(open(path, encoding="utf-8").read())
        for text in texts[:300]:
            assert np.frombuffer(own.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
