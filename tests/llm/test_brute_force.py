"""Mixing targets, credential spans and archive reading against plain Python versions."""

import random
import re
import zlib

import pytest

from strata.llm import credentials, source_mix, web_archive


def targets(sizes, weights=(5, 2, 1)):
    """Share 150% of all words by weight; a source's excess over twice its size goes to the others."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, open_names, out = 1.5 * sum(sizes.values()), set(names), {}
    while True:
        total = sum(weight[name] for name in open_names)
        share = {name: left * weight[name] / total for name in open_names}
        full = [name for name in open_names if share[name] > 2 * sizes[name]]
        if not full:
            return out | share
        for name in full:
            out[name] = 2.0 * sizes[name]
            left -= out[name]
            open_names.remove(name)


def test_mix_comes_near_its_targets(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "B", "c", "c", "c", "é", None]), " ".join(["w"] * rng.randint(0, 12))) for i in range(6000)]
    rows += [(-1, "tiny", "one"), (-2, "c", None), (-3, "c", "  \t")]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, _, text in rows}
    source = {i: name for i, name, _ in rows}
    sizes = {name: sum(size[i] for i in size if source[i] == name) for name in set(source.values())}
    want, taken = targets(sizes), dict.fromkeys(sizes, 0)
    result = source_mix.document_mix(spark, str(tmp_path)).collect()
    assert {r.doc_id: r["size"] for r in result} == size
    for r in result:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(want[source[r.doc_id]])
        assert r.taken <= 2 * r["size"]
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[name] - want[name]) <= 12 for name in sizes)


def test_base_spans_equal_plain_matching(spark):
    # made-up credentials, cut and joined at random
    rng = random.Random(5)
    pieces = ["password", "PassWd", "api_key", "apikey", "token", "secret", "'", '"', " ", " ", ":", "=", "AKIA", "ABCDEFG1234567", "AKIAXYZ",
              "0123456789abcdef", "deadbeef", "x/y+z.-_=", "é", "\n", "LongValue123456", "K"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(1500)]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)

    def base(text):
        spans = [(m.start(), 1, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        return sorted(spans + [(m.start(), 3, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])

    found = credentials.find_credentials(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for r in found:
        assert [(s.start, s["rank"], s.end) for s in r.spans if s["rank"] <= 3] == base(texts[r.id])


@pytest.mark.parametrize("part", [1, 7, 100, 1 << 20])
def test_archives_are_inflated_in_parts(monkeypatch, part):
    monkeypatch.setattr(web_archive, "PART_BYTES", part)
    records = [web_archive.page_record(i, "http://host.example/", b"a" * n, "00" * 20, None, "2024-01-01T00:00:00Z") for i, n in enumerate((0, 5, 9000))]

    def gzipped(data):
        deflater = zlib.compressobj(9, wbits=web_archive.GZIP)
        return deflater.compress(data) + deflater.flush()

    for archive in (gzipped(b"".join(records)), b"".join(map(gzipped, records))):
        for step in (3, len(archive)):
            assert list(web_archive.inflated_records(archive[i:i + step] for i in range(0, len(archive), step))) == records
        with pytest.raises(ValueError):
            list(web_archive.inflated_records([gzipped(b"".join(records)[:-1])]))
