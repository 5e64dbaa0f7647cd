"""Classifiers and clusters on the climate rows and the named colours."""

from __future__ import annotations

import numpy as np

from grist.plans import sites
from grist.sources.tables import read_table


def test_site_classifier_names_held_out_and_unlabelled_rows(spark, tables_small):
    years = read_table(spark, tables_small, "climate_years")
    rows = sites.classify_site(years).collect()
    asked = years.where("row_id % 4 = 0 or city = 'Unknown'").count()
    judged = [r["city"] == r["prediction"] for r in rows if r["city"] != "Unknown"]
    assert len(rows) == asked and "Unknown" not in {r["prediction"] for r in rows} and None not in {r["prediction"] for r in rows}
    assert np.mean(judged) >= 0.5


def test_site_clusters_have_converged(spark, tables_small):
    years = read_table(spark, tables_small, "climate_years").where("city <> 'Unknown'").toPandas().set_index("row_id")
    figures = years.loc[:, "tmax_01":"snwd_12"]
    placed = sites.cluster_sites_from(spark, tables_small).toPandas().set_index("row_id").loc[years.index]
    x, cluster = figures.fillna(figures.mean()).fillna(0).to_numpy(), placed["cluster"].to_numpy()
    centres = np.array([x[cluster == c].mean(axis=0) for c in range(10)])
    away = np.linalg.norm(x[:, None] - centres[None], axis=2)
    assert (away[np.arange(len(x)), cluster] <= away.min(axis=1) * (1 + 1e-6)).all()
    span = np.ptp(x, axis=0)
    scaled = (x - x.min(axis=0)) / np.where(span == 0, 1, span)
    scaled -= scaled.mean(axis=0)
    axes = np.linalg.svd(scaled, full_matrices=False)[2][:2]
    axes *= np.sign(axes[[0, 1], np.abs(axes).argmax(axis=1)])[:, None]
    assert np.allclose(placed[["pc1", "pc2"]].to_numpy(), scaled @ axes.T, atol=1e-8)
