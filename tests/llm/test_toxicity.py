"""The classifier's treatment of words that name groups, on sentences made up for the test."""

from blotter.llm import toxicity


def test_the_penalty_brings_swapped_sentences_together(spark, monkeypatch):
    # One group is named mostly in toxic rows, the other mostly in clean ones.
    rows = [(i, f"{'grub' if i % 2 else 'calm'} words about {('women' if i % 10 else 'men') if i % 2 else ('men' if i % 10 else 'women')}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int")
    gaps = {}
    for weight in (toxicity.FAIRNESS, 0.0):
        monkeypatch.setattr(toxicity, "FAIRNESS", weight)
        women, men, toxic = toxicity.fit_classifier(docs, labels)(["words about women", "words about men", "grub words about men"])
        gaps[weight] = abs(women - men)
        assert toxic > 0.7
    with_penalty, without = gaps.values()
    assert with_penalty < 0.02 and without > 5 * with_penalty
