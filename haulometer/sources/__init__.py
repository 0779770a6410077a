"""Read inputs with explicit schemas and publish outputs atomically, so a failed run changes nothing."""
