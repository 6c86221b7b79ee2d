"""Loading, training and scoring for digits, pets, speech, face masks and stored camera frames."""
