SELECT unnest([
    'hydraulic_pump', 'actuator', 'avionics_module', 'landing_gear', 'environmental_control'
]) AS component_class
