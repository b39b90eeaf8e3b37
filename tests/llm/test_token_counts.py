"""Documents of flat token files against a plain search of each file."""

from __future__ import annotations

import random

import numpy as np
import pytest

from metermill.llm.token_counts import document_spans


@pytest.mark.parametrize("block_ids", [7, 1 << 18])
def test_files_of_one_name_stay_apart(spark, tmp_path, block_ids):
    rng, want = random.Random(8), set()
    for folder, size in (("a=1", 0), ("a=2", 100), ("a=3", 1000), ("a=4", 1)):
        (tmp_path / folder).mkdir()
        ids = np.array([rng.choice([9, 9, 1, 2, 3, 4, 5, 6]) if size < 1000 else rng.choice([9] + [1] * 30) for _ in range(size)], "<u2")
        path = tmp_path / folder / "part-0.bin"
        path.write_bytes(ids.tobytes() + b"x")
        start = 0
        for k, end in enumerate([*np.flatnonzero(ids == 9).tolist(), size]):
            if end < size or start < size:
                want.add((str(path), k, start, end - start, end < size))
            start = end + 1
    got = [(r.file.removeprefix("file:"), r.document, r.start, r.n_tokens, r.ended) for r in document_spans(spark, f"{tmp_path}/*", 9, block_ids=block_ids).collect()]
    assert {(f"/{f.lstrip('/')}", *rest) for f, *rest in got} == want and len(got) == len(want)


def test_no_files(spark, tmp_path):
    assert document_spans(spark, str(tmp_path), 9).collect() == []
