"""Build the numeric feature matrix for model training from experiments and catalogues."""
