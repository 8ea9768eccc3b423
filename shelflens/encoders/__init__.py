"""Encoders that map text and images into a shared embedding space."""

from shelflens.encoders.base import Encoder
from shelflens.encoders.feature_table import FeatureTableEncoder
from shelflens.encoders.neural import NeuralEncoder
from shelflens.sources.tables import ShopData

__all__ = [
    "Encoder",
    "EncoderChoice",
    "FeatureTableEncoder",
    "NeuralEncoder",
    "choose_encoder",
]

# An encoder instance, the path to a saved encoder, or None to use the shop's encoder_weights table.
EncoderChoice = Encoder | str | None


def choose_encoder(shop: ShopData, choice: EncoderChoice) -> Encoder:
    if choice is None:
        return FeatureTableEncoder(shop.encoder_weights)
    return Encoder.load(shop.spark, choice) if isinstance(choice, str) else choice
