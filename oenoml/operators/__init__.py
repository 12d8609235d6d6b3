"""DataFrame operators: profiling, sampling, features, training, evaluation."""
