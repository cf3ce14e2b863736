"""Table operators: seeded ranking, sampling, balancing, phases, profiles and the training feed."""
