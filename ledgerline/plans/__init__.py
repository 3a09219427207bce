"""Jobs of the card warehouse: each takes a session and the folder of input tables."""
