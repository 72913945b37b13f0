"""The command-line runner finds jobs by module and name and rejects anything else."""

from __future__ import annotations

import pytest

from quarry.__main__ import resolve
from quarry.plans import books, products


def test_resolves_jobs():
    assert resolve("books.genre_price_and_sales") is books.genre_price_and_sales
    assert resolve("products.products_change_replay") is products.products_change_replay


@pytest.mark.parametrize("job", ["books", "os.system", "books.most_viewed", "books.nothing", "streaming.jobs"])
def test_rejects_other_names(job):
    with pytest.raises(SystemExit):
        resolve(job)
