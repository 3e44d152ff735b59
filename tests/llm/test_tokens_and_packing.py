"""Token ids, counts and packed sequences against the tokenizer library itself."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from brewlytics.llm.packing import pack_documents
from brewlytics.llm.token_counts import count_tokens
from brewlytics.llm.tokens import TextEncoder, encoder, tokenizer_path

TEXTS = ["a  b", " a", "a ", "a\n\nb", "x y z", "don't we'll I'M", "Σίσυφος ΣΑΣ", "éa b", "<|endoftext|> a<|endoftext|>b", "a\t b", "ª º µ ß", "\n", "　a b",
         "日本 語。 ok", "x\x1cy \x1c z", "Größe, naïve? Ja!", "", None, "word " * 3000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(name):
    known, library = encoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    for text in TEXTS:
        assert np.frombuffer(known.ids(text), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_word_is_encoded_once_whatever_marks_follow_it(name, monkeypatch):
    known, library = TextEncoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    whole, encoded = known._whole, []
    monkeypatch.setattr(known, "_whole", lambda text: encoded.append(text) or whole(text))
    text = "so late late, late... late!? late*** late.' late'll. late\"); ##late __ late_1 Übel!! ÜBEL$$$ l'été, LATE]]"
    assert np.frombuffer(known.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert not [part for part in encoded if part.strip() in ("late...", "late!?", "late***", "late\");", "Übel!!", "ÜBEL$$$", "LATE]]")]


def test_counts_come_from_the_cache_the_second_time(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS + TEXTS)], "doc_id long, text string, digest string")
    path = tokenizer_path("byte_bpe_50k.json")
    library, cache = Tokenizer.from_file(path), str(tmp_path / "cache")
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS + TEXTS)}
    for _ in range(2):
        counted = count_tokens(docs, cache, path)
        assert counted.columns == ["doc_id", "digest", "n_bytes", "n_tokens"]
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in counted.collect()} == want
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})


def test_packed_pieces_give_back_every_document(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS * 8)], "doc_id long, text string").repartition(5)
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    pieces = pack_documents(docs, tokenizer_path("word_bpe_49k.json"), size=100, windows=4, least_piece=8).collect()
    found, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.tokens, "<u4").tolist()
        assert p.length == len(ids) > 0 and p.start == len(found.setdefault(p.doc_id, []))
        found[p.doc_id] += ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS * 8)}
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= 100
    assert sum(map(len, found.values())) > 0.9 * 100 * len(sequences)
    assert pack_documents(docs.limit(0), tokenizer_path("word_bpe_49k.json")).collect() == []
