"""End-to-end batch jobs. Each reads its inputs and writes to an output directory."""
