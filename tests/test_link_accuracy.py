import random

from tests.support import BASE_IRI, triple_table
from tripleweave.plans.learning.embeddings import embedding_link_accuracy
from tripleweave.storage.scratch import Saved


def test_node_names_are_not_materialized_per_edge(spark, monkeypatch):
    bytes_written, original_init = [], Saved.__init__

    def record_bytes_written(self, *args, **kwargs):
        original_init(self, *args, **kwargs)
        bytes_written.append(self.bytes)

    monkeypatch.setattr(Saved, "__init__", record_bytes_written)
    rng, prefix = random.Random(0), "x" * 2000
    edges = [
        (f"{prefix}q{n}", "reads", f"{prefix}t{n % 4}/{t}")
        for n in range(100)
        for t in rng.sample(range(20), 15)
    ]
    (score,) = embedding_link_accuracy(spark, triple_table(spark, edges)).collect()
    assert score.p == BASE_IRI + "reads" and score.comparisons > 50 and score.auc > 0.9
    assert sum(bytes_written) < len(prefix) * len(edges)
