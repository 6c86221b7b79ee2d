"""Heuristic baseline detector and models for testing jobs before trained ones are available."""

from tallyloom.media.faces import FaceFinder, warm_regions
from tallyloom.media.models import LinearImageModel

BASELINE_FACE_DETECTOR = FaceFinder(warm_regions)

# Bare skin is redder than a mask: the log odds of no mask are 25 x (red - blue) - 2.
BASELINE_MASK_MODEL = LinearImageModel("channel_means", (25.0, 0.0, -25.0), -2.0)

# The log odds of a dog are 5 x (green - blue), so a grayscale image has probability 0.5.
BASELINE_PET_MODEL = LinearImageModel("channel_means", (0.0, 5.0, -5.0))
