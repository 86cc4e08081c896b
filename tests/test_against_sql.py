"""Every job that carries SQL gives the same rows as that SQL run on DuckDB."""

import importlib
import os

import pytest

from tests.compare import compare

MODULES = ["staging", "analyses", "codebook", "enrichment", "reports", "profiling", "quality",
           "warehouse", "streaming", "places", "visits", "published"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"portolan.jobs.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                if callable(getattr(mod, job, None)) and isinstance(getattr(mod, name), str):
                    out.append((m, job))
    return sorted(out)


CASES = _cases()

# Jobs whose result has an order that is part of the answer.
ORDERED = {"top_ports", "top_ports_f1", "top_business_ports", "top_cities", "state_arrivals_vs_foreign_born"}


def test_every_sql_has_a_case():
    assert len(CASES) >= 70


@pytest.mark.parametrize("module,job", CASES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, module, job, folder):
    mod = importlib.import_module(f"portolan.jobs.{module}")
    data_dir = os.path.join(data_root, folder)
    df = getattr(mod, job)(spark, data_dir)
    compare(df, data_dir, getattr(mod, f"{job.upper()}_SQL"), ordered=job in ORDERED)
