-- The seven parameters in table order, and whether their names suggest a logarithmic scale.
SELECT * FROM (VALUES
    (1, 'absorber_thickness_um', false),
    (2, 'absorber_shallow_acceptor_density_1percm3', true),
    (3, 'buffer_thickness_um', false),
    (4, 'buffer_shallow_donor_density_1percm3', true),
    (5, 'absorber_bandgap_ev', true),
    (6, 'absorber_defect_density_1percm3', true),
    (7, 'htl_thickness_um', false)
) AS listed(param_no, param_name, may_be_logged)
