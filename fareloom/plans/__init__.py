"""Batch jobs. Each takes its inputs and an output folder, and overwrites its previous output on rerun."""
