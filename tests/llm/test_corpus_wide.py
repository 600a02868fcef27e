"""Operators that need the whole corpus at once: source audit, whitening and packing, against plain versions."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing, source_audit, whitening


def slow_audit(rows, min_docs, top):
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang, source].update(terms)
        holding[lang].update(set(terms))
    found = set()
    for lang, docs in holding.items():
        kept = [term for term, n in docs.items() if n >= min_docs]
        sources = [b for a, b in counts if a == lang]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(o, sum(abs(own[s][t] - own[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, own[s][t] - whole[t]) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                found |= {(lang, s, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)}
    return found


def test_source_audit_equals_a_plain_version(documents):
    draw = np.random.default_rng(1)
    words = ["the", "The", "ÉTÉ", "été", "a1b", "naïve’s", "don't", "x", "日本", "tail"]
    rows = [
        (k, " ".join(draw.choice(words, draw.integers(0, 30), p=np.arange(10, 0, -1) / 55)), ("en", None, "fr")[k % 3], ("web", "news", None, "Ökö")[k % 4])
        for k in range(120)
    ]
    rows += [(900, None, "en", "silent"), (901, "", "xx", "one"), (902, "12 34", "xx", "two"), (903, "rare", "en", "web")]
    got = source_audit.source_divergence(documents(rows), min_docs=10, top=4).collect()
    assert {tuple(r) for r in got} == slow_audit([r[1:] for r in rows], 10, 4)
    assert len(got) == len(set(got))


def test_source_audit_of_an_empty_table(documents):
    assert source_audit.source_divergence(documents([])).collect() == []


def test_shares_are_exact_beyond_64_bits():
    assert source_audit._shares(np.array([2**62]), 2**62 + 10, 3).tolist() == [1 + 10**9 * (2**62 + 5) // (2**62 + 25)]


@pytest.mark.parametrize("width", [1, 4, 40])
def test_rank_one_updates_follow_the_scatter(width):
    draw = np.random.default_rng(width)
    rows = draw.normal(size=(90, width)) * np.linspace(1, 50, width) + 1e4
    rows[:, -1] = rows[:, 0]  # two equal dimensions
    rows[20:40] = rows[20]
    spectrum = whitening.Spectrum.empty(width)
    for row in rows[:30]:
        spectrum.add_vectors(row[None])
    spectrum.add_vectors(rows[30:])
    centred = rows - rows.mean(axis=0)
    rebuilt = spectrum.vectors * spectrum.values @ spectrum.vectors.T
    assert spectrum.n == 90 and np.allclose(spectrum.mean, rows.mean(axis=0), rtol=1e-12)
    assert np.allclose(rebuilt, centred.T @ centred, atol=1e-9 * spectrum.values[-1])
    assert np.allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(width), atol=1e-10)


def test_whitening_equals_an_eigendecomposition(spark):
    draw = np.random.default_rng(5)
    plain = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).tolist()
    odd = [None, [1.0] * 5, [float("nan")] + [0.0] * 5, [None] + [0.0] * 5, [float("inf")] + [0.0] * 5, []]
    vectors = spark.createDataFrame(list(enumerate(plain + plain[:50] * 3 + odd)), "id long, vector array<double>").repartition(7)
    whitened, fitted = whitening.whitened_vectors(vectors, "id", "vector", components=4)
    got = sorted(whitened.collect())
    assert [r.id for r in got] == list(range(450))

    x = np.floor(64 * np.array(plain)).astype(int) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - x.mean(axis=0)) @ axes / np.sqrt(values))[:, :1:-1]
    found = np.array([r.whitened for r in got])
    assert fitted.n == 300 and fitted.identity_error < 1e-9
    assert np.allclose(np.abs(found[:300]), np.abs(want), atol=1e-8)
    assert np.allclose(found[300:350], found[:50])
    assert np.allclose(fitted.explained, values[:1:-1] / values.sum())
    sums = x.sum(axis=0)
    assert [r.deviation for r in got[:300]] == ((300 * x - sums) ** 2).sum(axis=1).tolist()


def test_whitening_without_variance_has_no_components(spark):
    for rows in ([], [(1, [0.5, 1.0])], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]):
        whitened, fitted = whitening.whitened_vectors(spark.createDataFrame(rows, "id long, vector array<float>"), "id", "vector")
        assert [r.whitened for r in whitened.collect()] == [[]] * len(rows) and len(fitted.eigenvalues) == 0


ODD_TEXTS = [
    None, "", " \n\t", "a", "don't I'LL rock'n'roll", "12³ ¼ª", "İx ß ŉ ΑΣ. Å", "日本語 テスト", "é ́a", "<|endoftext|> hi",
    "a\xa0b\x85c", "\x1c\x1dA\x00B", "x" * 500, "word " * 9000, "Straße, straße; STRASSE", "_under_ ²x",
]


def test_documents_are_encoded_as_the_tokenizer_does_and_packed_without_gaps(documents):
    text = packing.read_tokenizer()
    tokenizer = Tokenizer.from_str(text)
    tokenizer.encode_special_tokens = True
    draw = np.random.default_rng(2)
    rows = [(k, t) for k, t in enumerate(ODD_TEXTS + ["lorem " * int(n) for n in draw.integers(1, 400, 200)])]
    docs = documents(rows).selectExpr("doc_id AS id", "text").repartition(5)
    packed = packing.pack(packing.token_pieces(docs, text, longest=512), 512).cache()
    whole = defaultdict(bytes)
    sequences = defaultdict(list)
    for r in sorted(packed.collect(), key=lambda r: (r.id, r.piece)):
        assert r.start * 4 == len(whole[r.id]) and r.length * 4 == len(r.ids)
        whole[r.id] += r.ids
        sequences[r.sequence_id].append((r.offset, r.length, bytes(r.ids)))
    for k, t in rows:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(whole[k], "<u4").tolist() == ids, t
    total = sum(map(len, whole.values())) // 4
    assert len(sequences) <= -(-total // 512) + 1
    contents = {}
    for sequence, parts in sequences.items():
        parts.sort()
        assert [at for at, _, _ in parts] == [0, *np.cumsum([n for _, n, _ in parts])[:-1]] and sum(n for _, n, _ in parts) <= 512
        contents[sequence] = b"".join(ids for _, _, ids in parts)
    assert {r.sequence_id: bytes(r.ids) for r in packing.packed_sequences(packed).collect()} == contents


def test_each_bin_is_as_full_as_any_choice_makes_it():
    draw = np.random.default_rng(4)
    for _ in range(200):
        lengths = sorted(draw.integers(1, 60, draw.integers(1, 9)).tolist(), reverse=True)
        counts = dict(sorted(Counter(lengths).items(), reverse=True))
        chosen = packing.fullest_bin(counts, 97)
        sums = {lengths[0]}
        for length in lengths[1:]:
            sums |= {s + length for s in sums if s + length <= 97}
        assert all(0 < n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(sums)


def test_packing_of_an_empty_table_and_of_equal_lengths(documents, save, spark):
    assert packing.document_sequences(spark, save("documents", documents([]))).collect() == []
    got = packing.document_sequences(spark, save("documents", documents([(7, None)] * 3 + [(None, "hello")]))).collect()
    assert len({r.sequence_id for r in got}) == 1 and len({r.offset for r in got}) == 4
    assert sum(r.length for r in got) == max(r.offset + r.length for r in got)
    assert {r.ids_crc32 for r in got if r.doc_id == 7} == {zlib.crc32(b"\x01\x00\x00\x00")}
