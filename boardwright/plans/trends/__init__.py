"""Sales trends by order date and by load date."""
