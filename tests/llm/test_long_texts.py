"""Texts of many megabytes: the same results, within a stated amount of memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from ledgerlake.llm import secrets, words


def peak(work) -> float:
    """Bytes that Python and NumPy hold at most while ``work`` runs."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_hashes_do_not_depend_on_slices(monkeypatch):
    text = "Some wordś of several lengths, " * 40 + "x" * 300 + " end"
    whole = next(words.word_slices(pa.array([text])))[1]
    want = [whole.hashes(n) for n in (None, 5)]
    monkeypatch.setattr(words, "SLICE_BYTES", 64)
    parts = words.Words(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]))
    for hashes, n in zip(want, (None, 5)):
        assert (parts.hashes(n) == hashes).all()


def test_words_of_a_long_text_take_little_memory():
    text = pa.array(["several words of text " * 2_300_000])  # 50 MB
    assert peak(lambda: [part.hashes() for _, part in words.word_slices(text)]) < 16 * 50e6


def test_long_credentials_take_little_memory():
    text = "https://example.com/x " + "0123456789abcdef" * 600_000  # 10 MB of hexadecimal digits, made up for the test
    assert peak(lambda: secrets.spans_of(text)) < 5e6
    strong, weak = secrets.spans_of("user: bob99 AKIA" + "A1" * 9 + " token=" + "q1" * 9)  # made up for the test
    assert [secrets.KINDS[s["kind"]] for s in strong] == ["assign", "access"]
    assert [secrets.KINDS[s["kind"]] for s in weak] == ["login"]
