"""Table builders and reports of the music and travel marts."""
