"""Networks trained on blocks of rows send the driver little."""

from photoz.operators import mlp as MLP


def test_the_driver_receives_one_set_of_weights_a_round(spark, monkeypatch):
    rows = spark.range(4000).selectExpr("id as objid", "sin(id) as a", "cos(3 * id) as b", "sin(id) + id % 2 as redshift")
    received, collect = [], type(rows).toArrow
    monkeypatch.setattr(type(rows), "toArrow", lambda self: received.append(collect(self)) or received[-1])
    model = MLP.fit_mlp(rows, ["a", "b"], layers=(8,), max_epochs=3, batch=64, batches_per_block=1)
    assert model.rounds and [table.num_rows for table in received] == [1] * 3
