"""Aligned tokenizers against groups and links found token by token."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from brewlytics.llm.alignment import Side, align_tokenizers, shared_ends
from brewlytics.llm.tokens import tokenizer_path

PATHS = [tokenizer_path(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def simple_tokens(text):
    """``(id, bytes)`` of both sides, or two empty lists."""
    one, two = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    one.encode_special_tokens = True
    if not text:
        return [], []
    encoding = one.encode(" " + text, add_special_tokens=False)
    code = lambda c: LETTERS[c]
    a = [(i, bytes(map(code, token))) for i, token in zip(encoding.ids, encoding.tokens)]
    b = []
    for i in two.encode(text):
        piece = two.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if two.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    return (a, b) if b"".join(x for _, x in a) == whole == b"".join(x for _, x in b) else ([], [])


def byte_letters():
    """The letter of each byte as the library's own pre-tokenizer gives it."""
    from tokenizers import pre_tokenizers

    level, letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False), {}
    for point in [*range(0x80), *range(0x80, 0x800), 0x800, *range(0x1000, 0x10000, 0x1000), *range(0x10000, 0x110000, 0x10000)]:
        if not 0xD800 <= point < 0xE000:
            letters |= dict(zip(level.pre_tokenize_str(chr(point))[0][0], chr(point).encode()))
    return letters


LETTERS = byte_letters()


def brute_force(rows):
    done, count = [], Counter()
    for key, text in rows:
        a, b = simple_tokens(text)
        groups, links, left, right = [], [], ([], 0), ([], 0)
        queue_a, queue_b = list(a), list(b)
        while queue_a or queue_b:  # take from the side that is behind until both are level
            if left[1] <= right[1]:
                i, x = queue_a.pop(0)
                left = (left[0] + [i], left[1] + len(x))
            else:
                i, x = queue_b.pop(0)
                right = (right[0] + [i], right[1] + len(x))
            if left[1] == right[1]:
                groups.append("|".join(",".join(map(str, side[0])) for side in (left, right)))
                left, right = ([], left[1]), ([], right[1])
        spans = []
        for side in (a, b):
            ends = np.cumsum([len(x) for _, x in side]).tolist()
            spans.append([(i, e - len(x), e) for (i, x), e in zip(side, ends)])
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        count.update(links)
        done.append((key, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    best = Counter()
    for (_, j), times in count.items():
        best[j] = max(best[j], times)
    return sorted(((key, n_a, n_b, n_groups, len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links), digest)
                   for key, n_a, n_b, n_groups, links, digest in done), key=repr)


def test_groups_and_links_match_single_steps(spark):
    rng = random.Random(6)
    words = ["the", "Kaffee", "naïve", "日本語", "кофе", "unbelievably", "3.14159", "<|endoftext|>", "</s>", "x", "\U0001F600", "don't", "é"]
    texts = [None, "", " ", "a", "\n", " lead", "trail ", "two  spaces", "line\nline", "a\n\nb", "tab\tand\r\n", "▁", "a▁b", " x", "<0x41>", "﻿q", "\nfirst", "a \nb", "　"]
    texts += [rng.choice([" ", " ", "\n"]).join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(60)]
    rows = list(enumerate(texts)) + [(3, "a"), (None, "the the")]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, a int, block int").repartition(3)
    assert sorted(map(tuple, align_tokenizers(docs, *PATHS).collect()), key=repr) == brute_force(rows)


@pytest.mark.parametrize("share", [0.001, 0.1, 0.9])
def test_shared_ends_of_any_density(share):
    rng = np.random.default_rng(7)
    total = 20_000
    a, b = (np.unique(np.append(rng.integers(1, total, int(total * share) + 1), total)) for _ in range(2))
    both = np.intersect1d(a, b)
    found = shared_ends(a, b, np.array([0, len(a)]), np.array([0, len(b)]))
    assert a[found].tolist() == both.tolist()


def test_short_texts_need_one_lookup(monkeypatch):
    """The ends of short texts are looked up together, instead of one after another by further division."""
    ends, bounds, calls = np.arange(1, 20_001), np.arange(0, 20_001, 20), []
    search = np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda *args: calls.append(1) or search(*args))
    assert shared_ends(ends, ends, bounds, bounds).tolist() == list(range(20_000))
    assert len(calls) == 1


def test_texts_that_tokens_do_not_give_back_leave_their_neighbours_alone(monkeypatch):
    """Made-up tokens of another text: in the second text they have as many bytes as the text, in the third more."""
    side = Side(PATHS[1])
    ids = side._encoder.ids
    monkeypatch.setattr(side._encoder, "ids", lambda text: ids(text.replace("#", "+").replace("*", "++")))
    found = side.tokens([b"one two", b"a # b", b"a * b", None, b"", b"three"])
    assert [tokens is not None for tokens in found] == [True, False, False, False, False, True]


def test_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *PATHS).collect() == []
