"""The restartable build from the source tables to the reconstructed headline index."""
