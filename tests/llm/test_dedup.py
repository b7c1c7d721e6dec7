"""Near, passage, byte, line and embedding dedup against brute force."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from meterline.llm import byte_dedup, components, embedding_dedup, line_dedup, near_dedup, substring_dedup, suffixes


def groups(nodes, linked) -> dict:
    """Each node's smallest reachable node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_equal_brute_force(documents, texts, width):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    root = groups(sets, linked)
    got = near_dedup.near_duplicates(documents, width, Fraction(4, 5)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert len(got) == len(sets)
    kept = near_dedup.keep_one_of_each(documents, width)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {i for i in root if root[i] == i}


def test_confirmed_links_connect_what_all_links_connect():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 100).astype(np.uint64)
    sets = [np.unique(np.append(rng.choice(base, 88, replace=False), rng.integers(0, 2**63, 4).astype(np.uint64))) for _ in range(150)]
    want = [(a, b) for a in range(150) for b in range(a) if 5 * len(np.intersect1d(sets[a], sets[b])) >= 4 * len(np.union1d(sets[a], sets[b]))]
    got = near_dedup.confirmed_links(np.arange(150), sets, Fraction(4, 5))
    assert groups(range(150), got) == groups(range(150), want) and len(got) < 150


def repeated(units: dict[int, bytes | list], width: int) -> dict[int, list[bool]]:
    first, gone = {}, {}
    for i in sorted(units):
        for k in range(len(units[i]) - width + 1):
            first.setdefault(tuple(units[i][k:k + width]), i)
    for i, own in units.items():
        gone[i] = [False] * len(own)
        for k in range(len(own) - width + 1):
            if first[tuple(own[k:k + width])] < i:
                gone[i][k:k + width] = [True] * width
    return gone


def runs(marks: list[bool]) -> int:
    return sum(m and not before for m, before in zip(marks, [False, *marks]))


@pytest.mark.parametrize("crowded", [4, 0])
def test_passages_equal_brute_force(documents, texts, crowded, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)  # with 0, every window is dealt by its own hash
    monkeypatch.setattr(substring_dedup, "BUCKET_WINDOWS", 500)
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    gone = repeated(words, 50)
    assert any(map(any, gone.values()))
    got = substring_dedup.remove_repeats(documents, 50).collect()
    assert {(r.doc_id, r.text.encode(), r.n_words, r.n_removed, len(r.spans)) for r in got} == {
        (i, b" ".join(w for w, g in zip(own, gone[i]) if not g), len(own), sum(gone[i]), runs(gone[i])) for i, own in words.items()}


def test_neighbouring_windows_are_mostly_dealt_together():
    from meterline.llm.text_arrays import Texts

    words = b" ".join(b"%d" % n for n in np.random.default_rng(5).integers(0, 500, 3000))
    texts = Texts(np.frombuffer(words, np.uint8), np.array([0, len(words)]))
    start, _ = texts.windows(50)
    runs = substring_dedup.window_hashes(texts.word_hashes, substring_dedup.RUN_WORDS)
    want = substring_dedup.mix(np.array([runs[i:i + 43].min() for i in start]))
    got = substring_dedup.smallest_runs(texts, 50)
    assert (got == want).all() and len(np.unique(got)) < len(start) / 15


def test_bytes_equal_brute_force(documents, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    gone = repeated(data, 50)
    got = byte_dedup.remove_repeated_bytes(documents, 50).collect()
    assert {(r.doc_id, bytes(r.content), r.n_bytes, r.n_removed, r.n_spans) for r in got} == {
        (i, bytes(b for b, g in zip(own, gone[i]) if not g), len(own), sum(gone[i]), runs(gone[i])) for i, own in data.items()}


def test_suffix_order_equals_sorting():
    rng = np.random.default_rng(4)
    for n in [*range(30), 200, 201, 202]:
        for letters in (rng.integers(0, 3, n), np.zeros(n, int), np.arange(n) % 4, rng.integers(0, 2**40, n)):
            assert suffixes.suffix_order(letters).tolist() == sorted(range(n), key=lambda i: letters[i:].tolist())


def test_repeated_windows_come_back_in_one_row_a_document(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_WINDOWS", 50)
    text = " ".join(f"word{i}" for i in range(300))
    found = substring_dedup.repeated_windows(spark.createDataFrame([(i, text) for i in range(4)], "doc_id long, text string"), 5)
    assert sorted((row.doc_id, len(row.hashes) // 8) for row in found.collect()) == [(1, 296), (2, 296), (3, 296)]


def test_chosen_suffixes_are_sorted_up_to_a_depth():
    rng = np.random.default_rng(5)
    for letters, depth in ((2, 3), (2, 8), (2, 20), (1, 50), (200, 9)):
        text = rng.integers(0, letters, 400).astype(np.uint8)
        at = rng.permutation(400 - depth)[:150]
        order, new = suffixes.prefix_order(text, at, depth)
        found = [text[i:i + depth].tobytes() for i in at[order]]
        assert found == sorted(found) and sorted(order) == list(range(150))
        assert new.tolist() == [True, *(a != b for a, b in zip(found, found[1:]))]


def test_lines_equal_brute_force(documents, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        lines = (texts[i] or "").split("\n")
        worded = [k for k, line in enumerate(lines) if line.encode().split()]
        gone = set()
        for k in range(max(len(worded) - 2, bool(worded))):
            at = worded[k:k + 3]
            window = tuple(lines[x] for x in at)
            if window in seen:
                gone |= set(range(at[0], at[-1] + 1))
            seen.add(window)
        want[i] = (texts[i] if texts[i] is None else "\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    got = line_dedup.dedup_lines(documents).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == want and len(got) == len(want)
    assert any(n for _, n in want.values())


def test_components_of_a_path_a_star_and_a_self_link(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(5, 5), (101, 100)]
    got = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.root) for r in got} == {(k, 100) for k in range(101, 141)} | {(k, 7) for k in range(200, 260)}


def test_embeddings_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=(4, 16))
    vectors = [(centre[k % 4] + rng.normal(size=16) * 0.06 * (k % 5)).tolist() for k in range(120)]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)] + [(200 + k, vectors[1], 1) for k in range(9)]
    odd = [(300, None, 1), (301, [0.0] * 16, 1), (302, [None, *vectors[1][1:]], 1), (303, [float("nan")] * 16, 1), (304, vectors[1], None), (305, vectors[1][:8], 1), (306, [], 1)]
    monkeypatch.setattr(embedding_dedup, "BLOCK", 20)
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.equal.outer([r[2] for r in rows], [r[2] for r in rows])) & ~np.eye(len(rows), dtype=bool)
    root = groups([r[0] for r in rows], [(rows[a][0], rows[b][0]) for a, b in np.argwhere(near)])
    want = {(r[0], int(n), root[r[0]]) for r, n in zip(rows, near.sum(axis=1))} | {(r[0], 0, r[0]) for r in odd}
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == want


def test_no_documents(no_documents):
    for run in (near_dedup.near_duplicates, substring_dedup.remove_repeats, byte_dedup.remove_repeated_bytes, line_dedup.dedup_lines):
        assert run(no_documents).collect() == []


def test_hashes_of_equal_words_are_equal_wherever_they_stand():
    from meterline.llm.text_arrays import Texts

    data = np.frombuffer(b"ab ab\tcab ab", np.uint8)
    found = Texts(data, np.array([0, 2, 7, 12])).word_hashes
    assert found[0] == found[1] == found[3] != found[2]
