"""Property tests: kernels accept any text, and no result depends on other texts in the batch."""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import decontamination, language_id, secret_scan, simhash, toxicity
from skyledger.llm.deobfuscation import CharacterModel, Decoder
from skyledger.llm.scripts import SCRIPTS, build_script_table

# Synthetic fragments that are edge cases for at least one operator.
FRAGMENTS = [
    *" \n\t\0\x1c\x85\xa0 ́.!$1aAbßİ漢ж😀",
    *[
        "a b",
        "i d i o t",
        "token=",
        "f" * 32,
        "MIIB" * 9,
        "30:" * 30,
        r"\n",
        "eyJ" * 20,
    ],
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
TEXT_LIST_STRATEGY = st.lists(TEXT_STRATEGY, min_size=1)

_CHARACTER_MODEL = CharacterModel(np.empty(0, np.int64), np.empty(0), np.empty(0))
_LANGUAGE_MODEL = language_id.LanguageModel(
    ["a", "b"],
    np.random.default_rng(0).normal(size=(2, language_id._NUM_HASH_BUCKETS)) * 9,
    np.arange(2 * len(SCRIPTS)).reshape(2, -1) % 3 > 0,
)
_ITEMS_BLOCK = decontamination._BenchmarkBlock(
    pa.array(["1"]), decontamination._Words.of(pa.array(["a b"]))
)
_TOXICITY_MODEL = toxicity.ToxicityModel(_CHARACTER_MODEL, {"a": 1.0}, -1.0)
KERNELS = {
    "search": partial(decontamination._search_shard, _ITEMS_BLOCK, 13),
    "fingerprint": partial(simhash._fingerprint_batch, 3),
    "restore": Decoder(_CHARACTER_MODEL).restore_all,
    "score": partial(toxicity._score_batch, Decoder(_CHARACTER_MODEL), _TOXICITY_MODEL),
    "label": partial(
        language_id._label_texts, _LANGUAGE_MODEL, build_script_table(), 2.0
    ),
    "scan": secret_scan._find_secrets_in_batch,
}


@pytest.mark.parametrize("name", KERNELS)
@settings(deadline=None, max_examples=150)
@given(texts=TEXT_LIST_STRATEGY)
def test_batch_results_match_individual_results(name, texts):
    individual_results = [KERNELS[name](pa.array([text]))[0].as_py() for text in texts]
    assert KERNELS[name](pa.array(texts)).to_pylist() == individual_results


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY)
def test_word_counts_match_reference_regex(texts):
    lowercased = [text.encode().lower().decode() for text in texts]
    expected = [
        len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)) for text in lowercased
    ]
    assert decontamination._Words.of(pa.array(texts)).counts.tolist() == expected


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY)
def test_secret_prefilter_has_no_false_negatives(texts):
    actual = secret_scan._find_secrets_in_batch(pa.array(texts)).to_pylist()
    assert actual == [
        [finding._asdict() for finding in secret_scan.scan(text)] for text in texts
    ]
