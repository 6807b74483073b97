"""The standard training schedules."""

from collections.abc import Sequence

from shelfmark.model.descent import Stage
from shelfmark.operators.features import DROPOUT_RATE, NOISE_DEVIATION

# A full run has two stages of five epochs; the second divides the learning rate by 100.
EPOCHS_PER_STAGE = 5
FINE_TUNING_DIVISOR = 100


def build_two_stage_schedule(
    first_stage: Stage, *, unfreeze: bool = False
) -> tuple[Stage, Stage]:
    """Return ``first_stage`` and an equally long fine-tuning stage that may unfreeze the encoder.

    Fine-tuning steps are small enough that one update per epoch performs as well as several.
    """
    return first_stage, first_stage._replace(
        learning_rate=first_stage.learning_rate / FINE_TUNING_DIVISOR,
        tune_encoder=first_stage.tune_encoder or unfreeze,
        updates=1,
    )


def override_stages(
    stages: Sequence[Stage],
    learning_rate: float | None = None,
    epochs: int | None = None,
    updates: int | None = None,
) -> list[Stage]:
    """Return the schedule with the given hyperparameter overrides applied.

    ``learning_rate`` and ``updates`` apply to the first stage; later learning rates are scaled
    proportionally. ``epochs`` applies to every stage.
    """
    if any(
        value is not None and value <= 0 for value in (learning_rate, epochs, updates)
    ):
        raise ValueError(
            "the learning rate, the epochs and the updates must be positive"
        )
    first_stage, *later_stages = stages
    factor = 1 if learning_rate is None else learning_rate / first_stage.learning_rate
    return [
        stage._replace(
            learning_rate=stage.learning_rate * factor, epochs=epochs or stage.epochs
        )
        for stage in [
            first_stage._replace(updates=updates or first_stage.updates),
            *later_stages,
        ]
    ]


_REGULARISED_STAGE = Stage(
    EPOCHS_PER_STAGE, 0.001, noise=NOISE_DEVIATION, dropout=DROPOUT_RATE
)

# Train a text model from scratch. N-gram embeddings start at zero, so both stages train them.
NGRAM_STAGES = build_two_stage_schedule(
    Stage(EPOCHS_PER_STAGE, 0.01, tune_encoder=True, updates=3)
)

# Train heads on a pretrained word-piece encoder, which is frozen in the first stage only.
WORD_PIECE_STAGES = build_two_stage_schedule(_REGULARISED_STAGE, unfreeze=True)

# Train heads on cached encoder features, resampling noise and dropout every epoch.
FEATURE_STAGES = build_two_stage_schedule(_REGULARISED_STAGE)

# Fit heads closely to cached encoder features: high learning rate, no noise or dropout.
CLOSE_FIT_STAGES = (Stage(EPOCHS_PER_STAGE, 0.1),)
