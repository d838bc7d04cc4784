"""Small models trained on the support corpus. Model size is bounded regardless of corpus size."""
