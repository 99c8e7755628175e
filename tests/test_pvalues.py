import math

from fleetwatch.functions.pvalues import chi2_sf, kolmogorov_sf


def test_ks_matches_published_value():
    assert abs(kolmogorov_sf(0.0261, 1667) - 0.202606) < 1e-5


def test_ks_single_observation_is_exact():
    # For n = 1, D = max(U, 1 - U) so P(D >= d) = 2 (1 - d) on [0.5, 1].
    for d in (0.55, 0.7, 0.9):
        assert abs(kolmogorov_sf(d, 1) - 2 * (1 - d)) < 1e-12


def test_ks_edges_and_monotone():
    assert kolmogorov_sf(0.0, 50) == 1.0
    assert kolmogorov_sf(1.0, 50) == 0.0
    values = [kolmogorov_sf(d, 200) for d in (0.02, 0.05, 0.08, 0.1, 0.2)]
    assert values == sorted(values, reverse=True)


def test_chi2_closed_form_two_degrees():
    for x in (0.5, 3.0, 12.0):
        assert abs(chi2_sf(x, 2) - math.exp(-x / 2)) < 1e-12


def test_chi2_published_value():
    assert abs(chi2_sf(8.468302, 7) - 0.293114) < 1e-6
    assert chi2_sf(0.0, 3) == 1.0


def test_ks_large_windows_stay_finite():
    # floor(n * d) near the exact-method limit needs factorials beyond double range
    for n, d in ((2199, 0.08), (9000, 0.02), (5000, 0.0399)):
        p = kolmogorov_sf(d, n)
        assert 0.0 <= p <= 1.0
    # both methods agree around the switch between them
    assert abs(kolmogorov_sf(199.5 / 10000, 10000) - kolmogorov_sf(200.5 / 10000, 10000)) < 2e-3


def test_small_ks_tails_are_not_rounded_to_zero():
    # the limit 2 exp(-2 n d^2) is near for large n; 1 minus the distribution function would lose it
    assert 0 < kolmogorov_sf(0.0866, 2030) < 1.2e-13
