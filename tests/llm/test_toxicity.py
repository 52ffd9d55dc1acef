import random

import numpy as np

from kestrel.llm.toxicity import FEATURES, WINDOW, Network, score_toxicity, train_toxicity


def test_gradients():
    rng = np.random.default_rng(0)
    network = Network(3)
    network.weights = {name: value.astype(np.float64) for name, value in network.weights.items()}
    network.weights["pool"][:] = rng.normal(size=len(network.weights["pool"]))
    inputs, steps = rng.normal(size=(20, FEATURES)), rng.integers(0, 20, (6, WINDOW))
    steps[0, 5:] = -1
    target = np.array([0, 1, 0, 1, 1, 0.0])

    def loss():
        odds = network.forward(inputs, steps)
        return np.mean(np.log1p(np.exp(odds)) - target * odds)

    grads = network.gradients(inputs, steps, target)
    for name, value in network.weights.items():
        at = tuple(rng.integers(0, size) for size in value.shape)
        value[at] += 1e-3
        above = loss()
        value[at] -= 2e-3
        assert abs((above - loss()) / 2e-3 - grads[name][at]) < 1e-5, name
        value[at] += 1e-3


def test_held_out_accuracy(spark):
    """Invented words; the made-up insults start alike and end in many ways."""
    rng = random.Random(2)
    plain = ["".join(rng.choices("bdklmnrst", k=1) + rng.choices("aeiou", k=1) + rng.choices("bdklmnrst", k=rng.randint(1, 4))) for _ in range(800)]

    def document(toxic):
        words = rng.choices(plain, k=rng.randint(5, 300))
        for _ in range(rng.randint(1, 4) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["grobz", "Vixu"]) + "".join(rng.choices("aeioust", k=3)))
        return " ".join(words), int(toxic)

    rows = [document(k % 3 == 0) for k in range(900)]
    model = train_toxicity(spark.createDataFrame([*rows[:600], (None, 1), ("x", None)], "text string, toxic int"))
    held = spark.createDataFrame([*rows[600:], (None, 0), ("", 0), (" .\n", 0)], "text string, score int")
    got = score_toxicity(held.withColumnRenamed("score", "toxic"), model).collect()
    assert sum(r.predicted == r.toxic for r in got) > 0.95 * len(got)
    assert [r.score for r in got if r.text in (None, "", " .\n")] == [0, 0, 0]
    one_kind = train_toxicity(spark.createDataFrame([("only this", 0)], "text string, toxic int"))
    assert {r.predicted for r in score_toxicity(held, one_kind).collect()} == {0}
    assert score_toxicity(held.limit(0), model).collect() == []
