import numpy as np

from salescope.plans.customers import customer_rfm_clusters
from salescope.sources.star import Star


def test_every_customer_is_nearest_to_its_own_cluster_mean(spark, data_root):
    star = Star.load(spark, f"{data_root}/sf0.001")
    pdf = customer_rfm_clusters(star, as_of="2016-01-01", k=4).toPandas()
    assert pdf.customer_key.is_unique
    x = pdf[["recency_months", "frequency", "monetary"]].astype(float).values
    std = x.std(0)
    z = (x - x.mean(0)) / np.where(std > 0, std, 1.0)
    labels = pdf.cluster.values
    assert set(labels) <= {0, 1, 2, 3}
    centres = {c: z[labels == c].mean(0) for c in np.unique(labels)}
    for i in range(len(z)):
        own = ((z[i] - centres[labels[i]]) ** 2).sum()
        assert all(own <= ((z[i] - m) ** 2).sum() + 1e-9 for m in centres.values())
