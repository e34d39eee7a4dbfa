"""Association scores, rankings and significance tests for yearly counts and raw documents."""
