"""Web archives and main text of pages."""

from __future__ import annotations

import gzip
import hashlib
import random

import numpy as np
import pytest

from tillstar.llm import archives, main_text

SCHEMA = "page_id long, url string, html string, start long, record_type int"


@pytest.fixture(scope="module")
def pages(spark):
    long = "<p>" + "long text " * 200 + "</p>"
    rows = [(1, "http://a.example/x y", long), (2, None, long), (3, "http://b.example/\r\nX: 1", "é"),
            (4, "", None), (5, "http://c.example", ""), (6, "http://d.example", long), (6, "u", long),
            (None, "v", "none"), (8, "w", "é" * 499 + "a"), (9, "w", "é" * 499 + "a"),
            (10, "w", "é" * 500), (11, "w", "é" * 500)]
    return spark.createDataFrame([(*row, 0, 0) for row in rows], SCHEMA)


def test_archives_round_trip(spark, pages, tmp_dir):
    archives.write_archives(pages, f"{tmp_dir}/archives", records_per_file=3)
    found = archives.read_archives(spark, f"{tmp_dir}/archives").collect()
    assert not any(row.gap_reason for row in found)
    html = {row.page_id: (row.html or "").encode() for row in pages.collect()}
    assert len(found) == pages.count()
    refers = {}
    for row in found:
        name = row.record_id.removeprefix("<urn:page:").removesuffix(">")
        page_id = int(name) if name else None
        assert row.payload_bytes == len(html[page_id])
        assert row.payload_digest == hashlib.sha1(html[page_id]).hexdigest()
        assert (row.record_type == "revisit") == (row.refers_to is not None)
        assert bytes(row.payload) == (b"" if row.refers_to else html[page_id])
        refers[page_id] = row.refers_to
    assert refers == {1: "<urn:page:6>", 2: "<urn:page:6>", 10: "<urn:page:11>",
                      **dict.fromkeys((3, 4, 5, 6, 8, 9, 11, None))}


@pytest.mark.parametrize("packed", [True, False])
def test_damaged_archives_lose_only_damaged_records(packed):
    # The archive is made up and then corrupted on purpose.
    rng = random.Random(3)
    payloads = [bytes(rng.randrange(256) for _ in range(200)) for _ in range(6)]
    records = [archives.record(i, f"u{i}", p, len(p), hashlib.sha1(p).hexdigest(), None, "d")
               for i, p in enumerate(payloads)]
    stored = [archives.member(r) if packed else r for r in records]
    ends = np.cumsum([len(s) for s in stored]).tolist()
    data = bytearray(b"".join(stored))
    data[ends[0] + len(stored[1]) - 60] ^= 0x55  # in the payload of the second record
    del data[ends[2] + 5:ends[2] + 25]  # in the headers of the fourth
    data = bytes(data[:-9])  # the last one is cut short
    found = list(archives.salvage(data))
    kept = [block.partition(b"\r\n\r\n")[2] for _, _, headers, block in found if headers]
    assert kept == [payloads[0], payloads[2], payloads[4]]
    assert sum(headers is None for _, _, headers, _ in found) == 3
    edges = [edge for start, end, *_ in found for edge in (start, end)]
    assert edges[0] == 0 and edges[-1] == len(data) and edges[1:-1:2] == edges[2::2]


def test_all_records_of_a_member_are_read():
    # The archives are made up and then corrupted on purpose.
    rng = random.Random(8)
    payloads = [bytes(rng.randrange(256) for _ in range(300)) for _ in range(9)]
    records = [archives.record(i, f"u{i}", p, len(p), hashlib.sha1(p).hexdigest(), None, "d")
               for i, p in enumerate(payloads)]

    def read(data: bytes) -> tuple[list[int], int]:
        found = list(archives.salvage(data))
        return ([payloads.index(block.partition(b"\r\n\r\n")[2]) for _, _, headers, block in found if headers],
                sum(headers is None for _, _, headers, _ in found))

    whole = archives.member(b"".join(records))
    assert read(whole) == (list(range(9)), 0)
    assert read(b"".join(archives.member(b"".join(records[i:i + 3])) for i in (0, 3, 6))) == (list(range(9)), 0)
    broken = records[4].replace(payloads[4][:50], bytes(50))
    assert read(archives.member(b"".join([*records[:4], broken, *records[5:]]))) == ([0, 1, 2, 3, 5, 6, 7, 8], 1)
    kept, gaps = read(whole[:len(whole) // 2])
    assert kept == [0, 1, 2, 3] and gaps == 1


def test_archive_members_end_with_zero():
    for content in (b"", b"x", bytes(17_000_000)):
        packed = archives.member(content)
        assert packed[-1] == 0 and gzip.decompress(packed) == content


def test_labeller_is_right_on_unseen_pages():
    rng = random.Random(99)
    labeller = main_text.trained_labeller()
    right = total = 0
    for _ in range(200):
        html, labels = main_text.training_page(rng)
        blocks = main_text.find_blocks(html)
        assert len(blocks) == len(labels)
        scores = labeller.scores(*main_text.padded([main_text.features(blocks)]))[0]
        right += int(((scores >= 0.5) == np.array(labels)).sum())
        total += len(labels)
    assert right > 0.97 * total


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    labeller = main_text.Labeller(3)
    labeller.weights = {k: v.astype(np.float64) for k, v in labeller.weights.items()}
    x, mask = main_text.padded([rng.random((n, main_text.INPUTS)) for n in (3, 5)])
    wanted = (rng.random(mask.shape) < 0.5) * mask

    def loss() -> float:
        p = labeller.scores(x, mask)
        return -float((np.log(np.where(wanted, p, 1 - p)) * mask).sum() / mask.sum())

    grads = labeller.gradients(x, mask, wanted)
    for name, values in labeller.weights.items():
        place = tuple(int(rng.integers(n)) for n in values.shape)
        kept = values[place]
        values[place] = kept + 1e-3
        above = loss()
        values[place] = kept - 1e-3
        slope = (above - loss()) / 2e-3
        values[place] = kept
        assert grads[name][place] == pytest.approx(slope, abs=2e-4)


@pytest.mark.parametrize("start", [
    "<head><title>No</title><meta charset=utf-8><style>p{}</style><body>",
    "<head><title>No</title><link rel=icon href=/i>",
    "<title>No</title>",
    "<head><title>No</title></head><body>",
])
def test_a_page_head_may_be_left_open(start):
    blocks = main_text.find_blocks(f"<html>{start}<p>First.</p><p>Second.</p>")
    assert [block.text for block in blocks] == ["First.", "Second."]
    assert not any("<head>" in block.path for block in blocks)


@pytest.mark.parametrize("icon", [
    "<svg class='i'/>", "<svg/>", "<svg><path d='M0 0'/><text>No</text></svg>", "<svg><path d='M0 0'>",
    "<div><svg></div>", "<svg><foreignObject><p>No</p></foreignObject></svg>"])
def test_text_after_an_icon_stays(icon):
    blocks = main_text.find_blocks(f"{icon}<p>First.</p><svg><text>No</text></svg><p>Second.</p>")
    assert [block.text for block in blocks] == ["First.", "Second."]


@pytest.mark.parametrize("html, texts", [
    ("<p title=it's>Hello there.</p><p>That's all.</p>", ["Hello there.", "That's all."]),
    ('<a href="/x"">two</a>', ["two"]), ("<p title = 'a>b' class=c>one</p>", ["one"])])
def test_stray_quotes_in_tags(html, texts):
    assert [block.text for block in main_text.find_blocks(html)] == texts


def test_main_text(spark, pages):
    page = ("<html><head><title>No</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a>"
            "<li><a href='/b'>News</a></ul></nav><article><h1>A  title &amp; more</h1><p>First <b>bold</b>\n"
            " words of the text.<p>Second one, with a <a href='/x'>link</a>.</p><script>var a='</p>';</script>"
            "<!-- no --></article><div class='comments'><p>I liked reading this a lot, thanks!</p></div>"
            "<footer>&copy; Someone</footer></body></html>")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", page)]
    docs = spark.createDataFrame([(*row, 0, 0) for row in rows], SCHEMA)
    found = {row.page_id: row for row in main_text.extract_main_text(docs).collect()}
    text = "A title & more\nFirst bold words of the text.\nSecond one, with a link."
    assert found[1].text == found[5].text == text and found[1].n_chars == len(text)
    assert found[2].text == found[3].text == ""
    assert main_text.extract_main_text(docs.limit(0)).count() == 0
