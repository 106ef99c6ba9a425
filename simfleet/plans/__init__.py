"""The jobs, one module per subject; each has transforms over ``Tables`` and ``run_*`` runners."""
